-- uses: replace_date_range
SELECT
  report_date,
  coalesce(dimension_values[2], '(not set)') AS page_path,
  coalesce(dimension_values[3], '(not set)') AS page_title,
  coalesce(TRY_CAST(metric_values[1] AS BIGINT), 0) AS page_views,
  coalesce(TRY_CAST(metric_values[2] AS BIGINT), 0) AS active_users,
  coalesce(TRY_CAST(metric_values[3] AS BIGINT), 0) AS new_users,
  coalesce(TRY_CAST(metric_values[4] AS BIGINT), 0) AS engaged_sessions,
  coalesce(TRY_CAST(metric_values[5] AS DOUBLE), 0.0) AS avg_session_duration,
  coalesce(TRY_CAST(metric_values[6] AS DOUBLE), 0.0) AS bounce_rate,
  coalesce(TRY_CAST(metric_values[7] AS BIGINT), 0) AS conversions,
  coalesce(TRY_CAST(metric_values[8] AS BIGINT), 0) AS event_count
FROM replace_date_range
WHERE report = 'pages' AND report_date IS NOT NULL
