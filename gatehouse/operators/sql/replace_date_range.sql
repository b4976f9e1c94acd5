WITH dated AS (
  SELECT *,
    CASE WHEN report = 'search'
      THEN CASE WHEN regexp_full_match(dimension_values[1], '\d{4}-\d{2}-\d{2}')
                THEN CAST(try_strptime(dimension_values[1], '%Y-%m-%d') AS DATE) END
      ELSE CASE WHEN regexp_full_match(dimension_values[1], '\d{8}')
                THEN CAST(try_strptime(dimension_values[1], '%Y%m%d') AS DATE) END
    END AS report_date
  FROM web_reports
),
winners AS (
  SELECT report, report_date, arg_max_null(load_id, (fetched_at, load_id)) AS load_id
  FROM dated WHERE report_date IS NOT NULL GROUP BY report, report_date
)
SELECT d.report, d.report_date, d.load_id, d.fetched_at, d.row_index, d.dimension_values, d.metric_values
FROM dated d JOIN winners w ON w.report = d.report AND w.report_date = d.report_date AND w.load_id = d.load_id
UNION ALL
SELECT report, report_date, load_id, fetched_at, row_index, dimension_values, metric_values
FROM dated WHERE report_date IS NULL
