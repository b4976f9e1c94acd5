-- uses: channel_shop_matrix
WITH s AS (
  SELECT sales_channel_id, shop, tickets,
    list_filter(sample_prices, lambda x: x IS NOT NULL) AS known
  FROM channel_shop_matrix
  WHERE sales_channel_id IN ('sch-web', 'sch-internal-booking') AND shop <> '(none)'
),
a AS (
  SELECT sales_channel_id, shop, tickets,
    list_reduce(list_prepend(0.0, known), lambda acc, x: acc + x) / nullif(CAST(len(known) AS DOUBLE), 0) AS avg_sample_price
  FROM s
)
SELECT * FROM a WHERE avg_sample_price < 43
