-- uses: _fact
WITH days AS (
  SELECT CAST(unnest(generate_series(DATE '2026-10-01', DATE '2026-10-31', INTERVAL 1 DAY)) AS DATE) AS day
),
sold AS (
  SELECT purchase_date AS day, count(*) AS n,
    CAST(sum(CAST(gross_price AS DECIMAL(28,6))) AS DOUBLE) AS g, CAST(sum(CAST(net_price AS DECIMAL(28,6))) AS DOUBLE) AS v
  FROM _fact GROUP BY 1
),
red AS (SELECT checkin_date AS day, count(*) AS n FROM _fact WHERE checkin_date IS NOT NULL GROUP BY 1)
SELECT days.day,
  coalesce(sold.n, 0) AS tickets_sold,
  coalesce(sold.g, 0.0) AS gross_sold,
  coalesce(sold.v, 0.0) AS net_sold,
  coalesce(red.n, 0) AS tickets_redeemed,
  coalesce(red.n, 0) - coalesce(sold.n, 0) AS surplus
FROM days LEFT JOIN sold ON sold.day = days.day LEFT JOIN red ON red.day = days.day
