WITH dated AS (
    SELECT w.*, coalesce(l.fetched_at, w.fetched_at) AS ran_at,
           CASE WHEN report = 'search' THEN try_strptime(dimension_values[1], '%Y-%m-%d') ELSE try_strptime(dimension_values[1], '%Y%m%d') END::DATE AS day,
           CASE WHEN report LIKE 'overview%' THEN 'overview' ELSE report END AS table_name
    FROM web_reports w LEFT JOIN web_loads l USING (load_id)
), kept AS (
    SELECT * FROM dated d
    WHERE day IS NOT NULL AND report <> 'overview_extra'
      AND (report <> 'purchases' OR coalesce(dimension_values[2], '(not set)') NOT IN ('', '(not set)'))
      AND NOT EXISTS (
          SELECT 1 FROM web_loads l
          WHERE d.day BETWEEN l.start_date AND l.end_date AND (l.fetched_at > d.ran_at OR (l.fetched_at = d.ran_at AND l.load_id > d.load_id)))
)
SELECT table_name, day AS report_date,
       CASE WHEN any_value(table_name) = 'overview' THEN count(DISTINCT load_id) ELSE count(*) END AS row_count,
       arg_max(load_id, (ran_at, load_id)) AS latest_load_id
FROM kept GROUP BY table_name, day
