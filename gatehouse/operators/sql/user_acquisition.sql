-- uses: decode_web_acquisition
SELECT report_date, first_user_source, first_user_medium, first_user_campaign, first_user_channel_group,
  CAST(sum(new_users) AS BIGINT) AS new_users,
  CAST(sum(total_users) AS BIGINT) AS total_users,
  CAST(sum(sessions) AS BIGINT) AS sessions,
  CAST(sum(engaged_sessions) AS DOUBLE) / nullif(CAST(sum(sessions) AS DOUBLE), 0) AS engagement_rate,
  CAST(sum(conversions) AS DOUBLE) / nullif(CAST(sum(total_users) AS DOUBLE), 0) AS conversions_per_user,
  CAST(sum(CAST(user_engagement_duration AS DECIMAL(28,6))) AS DOUBLE)
    / nullif(CAST(sum(total_users) AS DOUBLE), 0) AS engagement_per_user
FROM decode_web_acquisition
GROUP BY ALL
