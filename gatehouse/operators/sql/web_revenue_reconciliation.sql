-- uses: _last_click, _fact
WITH co AS (SELECT DISTINCT checkout_id FROM raw_transactions WHERE checkout_id IS NOT NULL),
web AS (
  SELECT lc.report_date AS day, count(*) AS web_orders,
    CAST(sum(CAST(lc.purchase_revenue AS DECIMAL(28,6))) AS DOUBLE) AS web_revenue,
    count(*) FILTER (WHERE co.checkout_id IS NULL) AS unmatched
  FROM _last_click lc LEFT JOIN co ON co.checkout_id = lc.transaction_id
  GROUP BY 1
),
t AS (
  SELECT purchase_date AS day, count(DISTINCT transaction_id) AS ticket_orders,
    CAST(sum(CAST(real_price AS DECIMAL(28,6))) AS DOUBLE) AS ticket_real
  FROM _fact WHERE sales_channel_id = 'sch-web' GROUP BY 1
)
SELECT coalesce(web.day, t.day) AS day,
  CAST(coalesce(web.web_orders, 0) AS BIGINT) AS web_orders,
  coalesce(web.web_revenue, 0.0) AS web_revenue,
  CAST(coalesce(t.ticket_orders, 0) AS BIGINT) AS ticket_orders,
  coalesce(t.ticket_real, 0.0) AS ticket_real,
  CAST(coalesce(web.unmatched, 0) AS BIGINT) AS unmatched
FROM web FULL OUTER JOIN t ON web.day = t.day
