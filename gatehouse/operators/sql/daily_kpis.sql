-- uses: _fact
WITH m AS (
  SELECT
    count(*) FILTER (WHERE purchase_date = DATE '2026-11-15') AS c_rows,
    count(*) FILTER (WHERE purchase_date = DATE '2026-11-08') AS p_rows,
    CAST(count(*) FILTER (WHERE purchase_date = DATE '2026-11-15' AND NOT is_complimentary) AS DOUBLE) AS c_tickets,
    CAST(count(*) FILTER (WHERE purchase_date = DATE '2026-11-08' AND NOT is_complimentary) AS DOUBLE) AS p_tickets,
    CAST(count(DISTINCT transaction_id) FILTER (WHERE purchase_date = DATE '2026-11-15' AND NOT is_complimentary) AS DOUBLE) AS c_orders,
    CAST(count(DISTINCT transaction_id) FILTER (WHERE purchase_date = DATE '2026-11-08' AND NOT is_complimentary) AS DOUBLE) AS p_orders,
    CAST(coalesce(sum(CAST(gross_price AS DECIMAL(28,6))) FILTER (WHERE purchase_date = DATE '2026-11-15' AND NOT is_complimentary), 0) AS DOUBLE) AS c_gross,
    CAST(coalesce(sum(CAST(gross_price AS DECIMAL(28,6))) FILTER (WHERE purchase_date = DATE '2026-11-08' AND NOT is_complimentary), 0) AS DOUBLE) AS p_gross,
    CAST(coalesce(sum(CAST(net_price AS DECIMAL(28,6))) FILTER (WHERE purchase_date = DATE '2026-11-15' AND NOT is_complimentary), 0) AS DOUBLE) AS c_net,
    CAST(coalesce(sum(CAST(net_price AS DECIMAL(28,6))) FILTER (WHERE purchase_date = DATE '2026-11-08' AND NOT is_complimentary), 0) AS DOUBLE) AS p_net,
    CAST(count(*) FILTER (WHERE purchase_date = DATE '2026-11-15' AND is_complimentary) AS DOUBLE) AS c_comps,
    CAST(count(*) FILTER (WHERE purchase_date = DATE '2026-11-08' AND is_complimentary) AS DOUBLE) AS p_comps,
    CAST(count(*) FILTER (WHERE checkin_date = DATE '2026-11-15') AS DOUBLE) AS c_checkins,
    CAST(count(*) FILTER (WHERE checkin_date = DATE '2026-11-08') AS DOUBLE) AS p_checkins
  FROM _fact
),
v AS (
  SELECT 'tickets' AS metric, CASE WHEN c_rows > 0 THEN c_tickets ELSE 0.0 END AS cur, CASE WHEN p_rows > 0 THEN p_tickets END AS pri, TRUE AS has_change FROM m
  UNION ALL SELECT 'orders', CASE WHEN c_rows > 0 THEN c_orders ELSE 0.0 END, CASE WHEN p_rows > 0 THEN p_orders END, FALSE FROM m
  UNION ALL SELECT 'gross', CASE WHEN c_rows > 0 THEN c_gross ELSE 0.0 END, CASE WHEN p_rows > 0 THEN p_gross END, TRUE FROM m
  UNION ALL SELECT 'net', CASE WHEN c_rows > 0 THEN c_net ELSE 0.0 END, CASE WHEN p_rows > 0 THEN p_net END, TRUE FROM m
  UNION ALL SELECT 'comps', CASE WHEN c_rows > 0 THEN c_comps ELSE 0.0 END, CASE WHEN p_rows > 0 THEN p_comps END, FALSE FROM m
  UNION ALL SELECT 'checkins', CASE WHEN c_checkins > 0 THEN c_checkins ELSE 0.0 END, CASE WHEN p_checkins > 0 THEN p_checkins END, TRUE FROM m
)
SELECT metric, cur AS current_value, pri AS prior_value,
  CASE WHEN has_change THEN (cur - pri) * 100.0 / nullif(pri, 0) END AS pct_change,
  CASE WHEN has_change THEN (cur - pri) * 100.0 / nullif(pri, 0) >= 0 END AS is_up
FROM v
