-- uses: latest_tickets
WITH c AS (
  SELECT
    count(*) FILTER (WHERE undershop_id IS NULL) AS direct_tickets,
    count(*) FILTER (WHERE undershop_id IS NOT NULL) AS shop_tickets,
    count(*) FILTER (WHERE undershop_id IS NULL AND real_price = regular_price) AS ds,
    count(*) FILTER (WHERE undershop_id IS NOT NULL AND real_price = regular_price) AS ss
  FROM latest_tickets
),
s AS (
  SELECT direct_tickets, shop_tickets,
    CAST(ds AS DOUBLE) / nullif(CAST(direct_tickets AS DOUBLE), 0) AS direct_same_share,
    CAST(ss AS DOUBLE) / nullif(CAST(shop_tickets AS DOUBLE), 0) AS shop_same_share
  FROM c
)
SELECT direct_tickets, shop_tickets, direct_same_share, shop_same_share,
  CASE WHEN coalesce(direct_same_share = 1.0, TRUE) AND coalesce(shop_same_share = 1.0, TRUE) THEN 'none differ'
       WHEN coalesce(direct_same_share = 1.0, TRUE) THEN 'only shops differ'
       ELSE 'direct differs' END AS verdict
FROM s
