-- uses: replace_date_range
SELECT
  report_date,
  coalesce(dimension_values[2], '(not set)') AS transaction_id,
  coalesce(dimension_values[3], '(not set)') AS source,
  coalesce(dimension_values[4], '(not set)') AS medium,
  coalesce(dimension_values[5], '(not set)') AS campaign,
  coalesce(dimension_values[6], '(not set)') AS default_channel_group,
  coalesce(dimension_values[7], '(not set)') AS device_category,
  coalesce(dimension_values[8], '(not set)') AS country,
  coalesce(dimension_values[9], '(not set)') AS city,
  coalesce(TRY_CAST(metric_values[1] AS BIGINT), 0) AS items_purchased,
  coalesce(TRY_CAST(metric_values[2] AS DOUBLE), 0.0) AS purchase_revenue
FROM replace_date_range
WHERE report = 'purchases' AND report_date IS NOT NULL
  AND coalesce(dimension_values[2], '(not set)') NOT IN ('', '(not set)')
