-- uses: _fact
WITH g AS (
  SELECT coalesce(event_name, 'Other') AS event_name,
    count(*) AS tickets,
    CAST(sum(CAST(gross_price AS DECIMAL(28,6))) AS DOUBLE) AS gross,
    CAST(sum(CAST(net_price AS DECIMAL(28,6))) AS DOUBLE) AS net
  FROM _fact
  WHERE purchase_date = DATE '2026-11-15' AND NOT is_complimentary
  GROUP BY 1
)
SELECT event_name, tickets, gross, net,
  CASE WHEN sum(net) OVER () > 0 THEN net * 100.0 / sum(net) OVER () ELSE 0.0 END AS pct_of_total,
  CAST(row_number() OVER (ORDER BY net DESC NULLS LAST, event_name) AS INTEGER) AS rank_net
FROM g
