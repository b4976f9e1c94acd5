-- uses: latest_tickets
SELECT sales_channel_id,
  min(created_at) AS first_seen_at,
  arg_min_null(ticket_id, (created_at, ticket_id)) AS sample_ticket_id,
  arg_min_null(real_price, (created_at, ticket_id)) AS sample_price,
  count(*) AS ticket_count,
  FALSE AS resolved
FROM latest_tickets
WHERE sales_channel_id IS NOT NULL AND sales_channel_id <> ''
  AND sales_channel_id NOT IN (SELECT sales_channel_id FROM partners WHERE sales_channel_id IS NOT NULL)
GROUP BY sales_channel_id
