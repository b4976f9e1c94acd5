SELECT 'partners' AS dimension, sales_channel_id AS key, count(*) AS rows, count(*) FILTER (WHERE is_active) AS active_rows
FROM partners GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'ticket_types', ticket_type_id, count(*), count(*) FILTER (WHERE is_active) FROM ticket_types GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'venue_events', event_id, count(*), count(*) FILTER (WHERE is_active) FROM venue_events GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'event_docs', event_id, count(*), count(*) FROM event_docs GROUP BY 2 HAVING count(*) > 1
