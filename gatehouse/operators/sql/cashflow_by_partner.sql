-- uses: _fact
SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS purchase_month, partner_name, partner_type, cashflow_status,
  count(*) AS tickets,
  count(DISTINCT transaction_id) AS orders,
  CAST(coalesce(sum(CAST(gross_price AS DECIMAL(28,6))), 0) AS DOUBLE) AS gross,
  CAST(coalesce(sum(CAST(net_price AS DECIMAL(28,6))), 0) AS DOUBLE) AS net,
  CAST(coalesce(sum(CAST(gross_price AS DECIMAL(28,6))), 0) - coalesce(sum(CAST(net_price AS DECIMAL(28,6))), 0) AS DOUBLE) AS commission
FROM _fact
GROUP BY ALL
