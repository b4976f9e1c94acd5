-- uses: latest_tickets
SELECT coalesce(undershop_id, '(none)') AS shop, count(*) AS tickets,
  CAST(count(*) AS DOUBLE) / CAST((SELECT count(*) FROM latest_tickets) AS DOUBLE) AS share_of_all
FROM latest_tickets
WHERE sales_channel_id IS NULL OR sales_channel_id = ''
GROUP BY 1
