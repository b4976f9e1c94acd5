-- uses: decode_web_overview, web_session_splits, decode_web_purchases, _fact
WITH web AS (
  SELECT report_date, count(DISTINCT transaction_id) AS web_orders,
    CAST(sum(CAST(purchase_revenue AS DECIMAL(28,6))) AS DOUBLE) AS web_revenue
  FROM decode_web_purchases GROUP BY report_date
),
sales AS (
  SELECT purchase_date AS report_date, count(*) AS tickets_sold,
    CAST(coalesce(sum(CAST(net_price AS DECIMAL(28,6))) FILTER (WHERE NOT is_complimentary), 0) AS DOUBLE) AS net_revenue
  FROM _fact GROUP BY 1
)
SELECT o.report_date, o.active_1_day_users AS dau, o.active_7_day_users AS wau, o.active_28_day_users AS mau,
  o.sessions, w.web_orders, w.web_revenue, s.tickets_sold, s.net_revenue,
  CAST(o.engaged_sessions AS DOUBLE) / nullif(CAST(o.sessions AS DOUBLE), 0) AS engagement_rate,
  CAST(o.user_engagement_duration AS DOUBLE) / nullif(CAST(o.active_users AS DOUBLE), 0) AS engagement_per_user,
  CAST(o.new_users AS DOUBLE) / nullif(CAST(o.total_users AS DOUBLE), 0) AS new_user_share,
  CAST(o.page_views AS DOUBLE) / nullif(CAST(o.sessions AS DOUBLE), 0) AS views_per_session,
  CAST(sp.mobile_sessions AS DOUBLE) / nullif(CAST(sp.device_sessions AS DOUBLE), 0) AS mobile_share,
  CAST(w.web_orders AS DOUBLE) / nullif(CAST(o.sessions AS DOUBLE), 0) AS web_conversion
FROM decode_web_overview o
LEFT JOIN web_session_splits sp ON sp.report_date = o.report_date
LEFT JOIN web w ON w.report_date = o.report_date
LEFT JOIN sales s ON s.report_date = o.report_date
