-- uses: replace_date_range
SELECT
  report_date,
  coalesce(dimension_values[2], '(not set)') AS device_category,
  coalesce(dimension_values[3], '(not set)') AS operating_system,
  coalesce(dimension_values[4], '(not set)') AS browser,
  coalesce(dimension_values[5], '(not set)') AS screen_resolution,
  coalesce(TRY_CAST(metric_values[1] AS BIGINT), 0) AS sessions,
  coalesce(TRY_CAST(metric_values[2] AS BIGINT), 0) AS total_users,
  coalesce(TRY_CAST(metric_values[3] AS BIGINT), 0) AS new_users,
  coalesce(TRY_CAST(metric_values[4] AS BIGINT), 0) AS engaged_sessions,
  coalesce(TRY_CAST(metric_values[5] AS DOUBLE), 0.0) AS avg_session_duration,
  coalesce(TRY_CAST(metric_values[6] AS DOUBLE), 0.0) AS bounce_rate,
  coalesce(TRY_CAST(metric_values[7] AS BIGINT), 0) AS conversions
FROM replace_date_range
WHERE report = 'technology' AND report_date IS NOT NULL
