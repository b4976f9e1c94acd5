WITH lines AS (
  SELECT sheet, line_no, cells,
    regexp_replace(cells[1], '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS c0,
    regexp_replace(cells[5], '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS c4,
    regexp_replace(cells[10], '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS c9
  FROM budget_sheet
  WHERE line_no > 2 AND ((sheet = 'tickets' AND len(cells) >= 10) OR (sheet = 'redemptions' AND len(cells) >= 5))
),
parsed AS (
  SELECT sheet, line_no,
    CASE WHEN len(string_split(c0, '/')) = 2
          AND TRY_CAST(string_split(c0, '/')[1] AS INTEGER) > 0
          AND TRY_CAST(string_split(c0, '/')[2] AS INTEGER) > 0
         THEN TRY_CAST(printf('%04d-%02d-%02d', 2026, TRY_CAST(string_split(c0, '/')[1] AS INTEGER),
                              TRY_CAST(string_split(c0, '/')[2] AS INTEGER)) AS DATE) END AS budget_date,
    CASE WHEN c4 IN ('', '-', '$-') OR regexp_replace(c4, '[^0-9]', '', 'g') = '' THEN NULL
         ELSE TRY_CAST(regexp_replace(c4, '[^0-9]', '', 'g') AS BIGINT) END AS n,
    CASE WHEN c9 IN ('', '-', '$-') OR regexp_replace(c9, '[^0-9.]', '', 'g') = '' THEN NULL
         ELSE TRY_CAST(regexp_replace(c9, '[^0-9.]', '', 'g') AS DOUBLE) END AS money
  FROM lines
),
t AS (
  SELECT budget_date, arg_max_null(n, line_no) AS budgeted_tickets_sold, arg_max_null(money, line_no) AS budgeted_net_revenue
  FROM parsed WHERE sheet = 'tickets' AND budget_date IS NOT NULL GROUP BY budget_date
),
r AS (
  SELECT budget_date, arg_max_null(n, line_no) AS budgeted_redemptions
  FROM parsed WHERE sheet = 'redemptions' AND budget_date IS NOT NULL GROUP BY budget_date
)
SELECT coalesce(t.budget_date, r.budget_date) AS budget_date, t.budgeted_tickets_sold, r.budgeted_redemptions,
  t.budgeted_net_revenue
FROM t FULL OUTER JOIN r ON t.budget_date = r.budget_date
