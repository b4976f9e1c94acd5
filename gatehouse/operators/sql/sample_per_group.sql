-- uses: latest_tickets
SELECT sales_channel_id, rank, ticket_id, undershop_id, real_price, created_at FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY sales_channel_id ORDER BY created_at, ticket_id) AS INTEGER) AS rank
  FROM latest_tickets
) WHERE rank <= 5
