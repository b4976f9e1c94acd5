-- uses: _fact
SELECT partner_name, partner_type, sales_channel_id,
  count(*) AS tickets,
  count(DISTINCT transaction_id) AS orders,
  CAST(sum(CAST(gross_price AS DECIMAL(28,6))) AS DOUBLE) AS gross,
  CAST(sum(CAST(net_price AS DECIMAL(28,6))) AS DOUBLE) AS net,
  CAST(sum(CAST(gross_price AS DECIMAL(28,6))) - sum(CAST(net_price AS DECIMAL(28,6))) AS DOUBLE) AS commission,
  CAST(sum(CAST(net_price AS DECIMAL(28,6))) AS DOUBLE) / nullif(CAST(count(*) AS DOUBLE), 0) AS net_per_ticket,
  CAST(sum(CAST(net_price AS DECIMAL(28,6))) AS DOUBLE)
     / nullif(CAST(sum(CAST(gross_price AS DECIMAL(28,6))) AS DOUBLE), 0) AS net_share_of_gross
FROM _fact
WHERE NOT is_complimentary AND purchase_date BETWEEN DATE '2026-10-01' AND DATE '2026-10-31'
GROUP BY ALL
ORDER BY net DESC NULLS LAST
