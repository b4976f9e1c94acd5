-- uses: latest_tickets, latest_transactions
WITH rows AS (
  SELECT 'tickets' AS source, undershop_id, real_price, regular_price FROM latest_tickets
  UNION ALL
  SELECT 'transactions', undershop_id, real_price, regular_price FROM latest_transactions
),
m AS (
  SELECT source, coalesce(undershop_id, 'DIRECT') AS shop, count(*) AS rows,
    CAST(sum(CAST(real_price AS DECIMAL(28,6))) AS DOUBLE) / nullif(CAST(count(real_price) AS DOUBLE), 0) AS mean_real,
    CAST(sum(CAST(regular_price AS DECIMAL(28,6))) AS DOUBLE) / nullif(CAST(count(regular_price) AS DOUBLE), 0) AS mean_regular
  FROM rows GROUP BY 1, 2
)
SELECT source, shop, rows, mean_real, mean_regular,
  CASE WHEN mean_regular > 0 THEN (mean_regular - mean_real) * 100 / mean_regular ELSE 0.0 END AS discount_pct
FROM m
