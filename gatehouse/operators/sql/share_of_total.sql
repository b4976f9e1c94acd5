-- uses: _fact
WITH g AS (
  SELECT channel_group, CAST(sum(CAST(net_price AS DECIMAL(28,6))) AS DOUBLE) AS net FROM _fact GROUP BY channel_group
)
SELECT channel_group, net,
  CASE WHEN sum(net) OVER () > 0 THEN net * 100.0 / sum(net) OVER () ELSE 0.0 END AS pct_of_total
FROM g
