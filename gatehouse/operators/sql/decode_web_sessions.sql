-- uses: replace_date_range
SELECT
  report_date,
  coalesce(dimension_values[2], '(not set)') AS source,
  coalesce(dimension_values[3], '(not set)') AS medium,
  coalesce(dimension_values[4], '(not set)') AS campaign,
  coalesce(dimension_values[5], '(not set)') AS default_channel_group,
  coalesce(dimension_values[6], '(not set)') AS device_category,
  coalesce(dimension_values[7], '(not set)') AS country,
  coalesce(dimension_values[8], '(not set)') AS city,
  coalesce(dimension_values[9], '(not set)') AS landing_page,
  coalesce(TRY_CAST(metric_values[1] AS BIGINT), 0) AS sessions,
  coalesce(TRY_CAST(metric_values[2] AS BIGINT), 0) AS engaged_sessions,
  coalesce(TRY_CAST(metric_values[3] AS BIGINT), 0) AS total_users,
  coalesce(TRY_CAST(metric_values[4] AS BIGINT), 0) AS new_users,
  coalesce(TRY_CAST(metric_values[5] AS BIGINT), 0) AS page_views,
  coalesce(TRY_CAST(metric_values[6] AS DOUBLE), 0.0) AS avg_session_duration,
  coalesce(TRY_CAST(metric_values[7] AS DOUBLE), 0.0) AS bounce_rate,
  coalesce(TRY_CAST(metric_values[8] AS BIGINT), 0) AS conversions,
  coalesce(TRY_CAST(metric_values[9] AS BIGINT), 0) AS event_count
FROM replace_date_range
WHERE report = 'sessions' AND report_date IS NOT NULL
