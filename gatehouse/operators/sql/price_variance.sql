-- uses: latest_tickets
WITH lt AS (SELECT * FROM latest_tickets WHERE ticket_type_id IS NOT NULL),
per_shop AS (SELECT ticket_type_id, undershop_id, count(*) AS tickets FROM lt GROUP BY ALL),
prices AS (
  SELECT ticket_type_id, list_sort(list_distinct(list(real_price) FILTER (WHERE real_price IS NOT NULL))) AS prices
  FROM lt GROUP BY ticket_type_id
),
per_type AS (
  SELECT ticket_type_id, count(*) AS shop_count,
    list_sort(list({'shop': coalesce(undershop_id, 'DIRECT'), 'tickets': tickets})) AS shop_counts
  FROM per_shop GROUP BY ticket_type_id
)
SELECT t.ticket_type_id, coalesce(p.prices, []) AS prices, t.shop_count, t.shop_counts
FROM per_type t LEFT JOIN prices p ON p.ticket_type_id = t.ticket_type_id
WHERE len(coalesce(p.prices, [])) > 1 AND t.shop_count > 1
