-- uses: replace_date_range
SELECT
  report_date,
  coalesce(dimension_values[2], '') AS query,
  coalesce(dimension_values[3], '') AS page,
  coalesce(dimension_values[4], '') AS device,
  coalesce(dimension_values[5], '') AS country,
  coalesce(TRY_CAST(metric_values[1] AS DOUBLE), 0.0) AS clicks,
  coalesce(TRY_CAST(metric_values[2] AS DOUBLE), 0.0) AS impressions,
  coalesce(TRY_CAST(metric_values[3] AS DOUBLE), 0.0) AS ctr,
  coalesce(TRY_CAST(metric_values[4] AS DOUBLE), 0.0) AS position
FROM replace_date_range
WHERE report = 'search' AND report_date IS NOT NULL
