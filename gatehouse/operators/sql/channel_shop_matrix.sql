-- uses: latest_tickets
WITH r AS (SELECT sales_channel_id, coalesce(undershop_id, '(none)') AS shop, created_at, ticket_id, real_price FROM latest_tickets),
pairs AS (
  SELECT sales_channel_id, shop, count(*) AS tickets,
    list(real_price ORDER BY created_at, ticket_id)[1:5] AS sample_prices
  FROM r GROUP BY sales_channel_id, shop
)
SELECT sales_channel_id, shop, tickets, sum(tickets) OVER (PARTITION BY sales_channel_id) AS channel_total, sample_prices
FROM pairs
