-- uses: _fact
SELECT partner_name, partner_type,
  count(*) AS tickets,
  CAST(sum(CAST(gross_price AS DECIMAL(28,6))) AS DOUBLE) AS gross,
  CAST(sum(CAST(net_price AS DECIMAL(28,6))) AS DOUBLE) AS net,
  CAST(sum(CAST(gross_price AS DECIMAL(28,6))) - sum(CAST(net_price AS DECIMAL(28,6))) AS DOUBLE) AS commission,
  CAST(sum(CAST(net_price AS DECIMAL(28,6))) AS DOUBLE)
    / nullif(CAST(sum(CAST(gross_price AS DECIMAL(28,6))) AS DOUBLE), 0) AS margin
FROM _fact
WHERE NOT is_complimentary
GROUP BY ALL
