-- uses: latest_tickets
SELECT kind, id, count(*) AS tickets FROM (
  SELECT 'channel' AS kind, sales_channel_id AS id FROM latest_tickets
  UNION ALL SELECT 'shop', undershop_id FROM latest_tickets
) WHERE id IS NOT NULL AND id <> ''
GROUP BY kind, id
