-- uses: unknown_channel_check
SELECT sales_channel_id, first_seen_at, ticket_count, sample_ticket_id
FROM unknown_channel_check WHERE NOT resolved
ORDER BY first_seen_at DESC NULLS LAST, sales_channel_id
LIMIT 10
