-- uses: replace_date_range
WITH main AS (
  SELECT report_date,
    coalesce(TRY_CAST(metric_values[1] AS BIGINT), 0) AS active_users,
    coalesce(TRY_CAST(metric_values[2] AS BIGINT), 0) AS active_1_day_users,
    coalesce(TRY_CAST(metric_values[3] AS BIGINT), 0) AS active_7_day_users,
    coalesce(TRY_CAST(metric_values[4] AS BIGINT), 0) AS active_28_day_users,
    coalesce(TRY_CAST(metric_values[5] AS BIGINT), 0) AS total_users,
    coalesce(TRY_CAST(metric_values[6] AS BIGINT), 0) AS new_users,
    coalesce(TRY_CAST(metric_values[7] AS BIGINT), 0) AS sessions,
    coalesce(TRY_CAST(metric_values[8] AS BIGINT), 0) AS engaged_sessions,
    coalesce(TRY_CAST(metric_values[9] AS DOUBLE), 0.0) AS avg_session_duration,
    coalesce(TRY_CAST(metric_values[10] AS BIGINT), 0) AS page_views,
    row_number() OVER (PARTITION BY report_date ORDER BY row_index, load_id, fetched_at) AS rn
  FROM replace_date_range WHERE report = 'overview_main' AND report_date IS NOT NULL
),
extra AS (
  SELECT report_date,
    coalesce(TRY_CAST(metric_values[1] AS DOUBLE), 0.0) AS engagement_rate,
    coalesce(TRY_CAST(metric_values[2] AS BIGINT), 0) AS conversions,
    coalesce(TRY_CAST(metric_values[3] AS DOUBLE), 0.0) AS user_engagement_duration,
    coalesce(TRY_CAST(metric_values[4] AS BIGINT), 0) AS event_count,
    coalesce(TRY_CAST(metric_values[5] AS BIGINT), 0) AS total_users,
    coalesce(TRY_CAST(metric_values[6] AS BIGINT), 0) AS new_users,
    row_number() OVER (PARTITION BY report_date ORDER BY row_index, load_id, fetched_at) AS rn
  FROM replace_date_range WHERE report = 'overview_extra' AND report_date IS NOT NULL
)
SELECT m.report_date, m.active_users, m.active_1_day_users, m.active_7_day_users, m.active_28_day_users,
  m.total_users, m.new_users,
  CASE WHEN x.report_date IS NOT NULL THEN greatest(0, x.total_users - x.new_users)
       ELSE greatest(0, m.total_users - m.new_users) END AS returning_users,
  m.sessions, m.engaged_sessions, m.avg_session_duration, m.page_views,
  coalesce(x.engagement_rate, 0.0) AS engagement_rate,
  coalesce(x.conversions, 0) AS conversions,
  coalesce(x.user_engagement_duration, 0.0) AS user_engagement_duration,
  coalesce(x.event_count, 0) AS event_count
FROM main m LEFT JOIN (SELECT * FROM extra WHERE rn = 1) x ON x.report_date = m.report_date
WHERE m.rn = 1
