-- uses: replace_date_range
SELECT
  report_date,
  coalesce(dimension_values[2], '(not set)') AS first_user_source,
  coalesce(dimension_values[3], '(not set)') AS first_user_medium,
  coalesce(dimension_values[4], '(not set)') AS first_user_campaign,
  coalesce(dimension_values[5], '(not set)') AS first_user_channel_group,
  coalesce(TRY_CAST(metric_values[1] AS BIGINT), 0) AS new_users,
  coalesce(TRY_CAST(metric_values[2] AS BIGINT), 0) AS total_users,
  coalesce(TRY_CAST(metric_values[3] AS BIGINT), 0) AS sessions,
  coalesce(TRY_CAST(metric_values[4] AS BIGINT), 0) AS engaged_sessions,
  coalesce(TRY_CAST(metric_values[5] AS BIGINT), 0) AS conversions,
  coalesce(TRY_CAST(metric_values[6] AS DOUBLE), 0.0) AS user_engagement_duration
FROM replace_date_range
WHERE report = 'acquisition' AND report_date IS NOT NULL
