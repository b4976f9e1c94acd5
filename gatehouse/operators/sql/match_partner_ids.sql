-- uses: latest_tickets
WITH ids AS (SELECT DISTINCT sales_channel_id FROM partners),
cand AS (
  SELECT sales_channel_id, sales_channel_id AS candidate FROM ids
  UNION ALL
  SELECT sales_channel_id, substring(sales_channel_id, 5) FROM ids WHERE starts_with(sales_channel_id, 'sch_')
),
ch AS (SELECT sales_channel_id AS candidate, count(*) AS n FROM latest_tickets GROUP BY 1),
sh AS (SELECT undershop_id AS candidate, count(*) AS n FROM latest_tickets GROUP BY 1)
SELECT c.sales_channel_id,
  CAST(coalesce(sum(ch.n), 0) AS BIGINT) AS as_channel,
  CAST(coalesce(sum(sh.n), 0) AS BIGINT) AS as_shop,
  CASE WHEN coalesce(sum(ch.n), 0) > 0 OR coalesce(sum(sh.n), 0) > 0 THEN 'found' ELSE 'not found' END AS status
FROM cand c LEFT JOIN ch ON ch.candidate = c.candidate LEFT JOIN sh ON sh.candidate = c.candidate
GROUP BY c.sales_channel_id
