-- uses: _fact
WITH g AS (
  SELECT
    CASE WHEN channel_group = 'Retail / Box Office' THEN 'Walk-in'
         WHEN channel_group IN ('Web Sales', 'OTA', 'Unattributed Partner') THEN 'Online'
         WHEN channel_group = 'Groups' THEN 'Groups'
         ELSE 'Other' END AS bucket,
    count(*) AS tickets,
    CAST(sum(CAST(gross_price AS DECIMAL(28,6))) AS DOUBLE) AS gross,
    CAST(sum(CAST(net_price AS DECIMAL(28,6))) AS DOUBLE) AS net
  FROM _fact
  WHERE purchase_date = DATE '2026-11-15'
  GROUP BY 1
)
SELECT bucket, tickets, gross, net,
  CASE WHEN sum(net) OVER () > 0 THEN net * 100.0 / sum(net) OVER () ELSE 0.0 END AS pct_of_total
FROM g
