-- uses: decode_web_pages
SELECT report_date, page_path, page_title,
  CAST(sum(page_views) AS BIGINT) AS page_views,
  CAST(sum(active_users) AS BIGINT) AS active_users,
  CAST(sum(new_users) AS BIGINT) AS new_users,
  CAST(sum(engaged_sessions) AS BIGINT) AS engaged_sessions,
  CAST(sum(conversions) AS BIGINT) AS conversions,
  CAST(sum(event_count) AS BIGINT) AS event_count,
  CAST(sum(CAST(avg_session_duration * engaged_sessions AS DECIMAL(28,6))) AS DOUBLE)
    / nullif(CAST(sum(engaged_sessions) AS DOUBLE), 0) AS avg_session_duration,
  CAST(sum(CAST(bounce_rate * page_views AS DECIMAL(28,6))) AS DOUBLE)
    / nullif(CAST(sum(page_views) AS DOUBLE), 0) AS bounce_rate,
  CAST(sum(conversions) AS DOUBLE) / nullif(CAST(sum(active_users) AS DOUBLE), 0) AS conversion_rate
FROM decode_web_pages
GROUP BY ALL
