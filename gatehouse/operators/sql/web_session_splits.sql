-- uses: decode_web_sessions, decode_web_technology
WITH c AS (
  SELECT report_date,
    sum(CASE WHEN default_channel_group = 'Organic Search' THEN sessions ELSE 0 END) AS organic_search,
    sum(CASE WHEN default_channel_group = 'Paid Search' THEN sessions ELSE 0 END) AS paid_search,
    sum(CASE WHEN default_channel_group = 'Direct' THEN sessions ELSE 0 END) AS direct,
    sum(CASE WHEN default_channel_group = 'Organic Social' THEN sessions ELSE 0 END) AS organic_social,
    sum(CASE WHEN default_channel_group = 'Paid Social' THEN sessions ELSE 0 END) AS paid_social,
    sum(CASE WHEN default_channel_group = 'Email' THEN sessions ELSE 0 END) AS email,
    sum(CASE WHEN default_channel_group = 'Referral' THEN sessions ELSE 0 END) AS referral,
    sum(CASE WHEN default_channel_group = 'Unassigned' THEN sessions ELSE 0 END) AS unassigned,
    sum(sessions) AS total_sessions
  FROM decode_web_sessions GROUP BY report_date
),
d AS (
  SELECT report_date,
    sum(CASE WHEN device_category = 'mobile' THEN sessions ELSE 0 END) AS mobile_sessions,
    sum(CASE WHEN device_category = 'desktop' THEN sessions ELSE 0 END) AS desktop_sessions,
    sum(CASE WHEN device_category = 'tablet' THEN sessions ELSE 0 END) AS tablet_sessions,
    sum(sessions) AS device_sessions
  FROM decode_web_technology GROUP BY report_date
)
SELECT coalesce(c.report_date, d.report_date) AS report_date,
  CAST(coalesce(c.organic_search, 0) AS BIGINT) AS organic_search,
  CAST(coalesce(c.paid_search, 0) AS BIGINT) AS paid_search,
  CAST(coalesce(c.direct, 0) AS BIGINT) AS direct,
  CAST(coalesce(c.organic_social, 0) AS BIGINT) AS organic_social,
  CAST(coalesce(c.paid_social, 0) AS BIGINT) AS paid_social,
  CAST(coalesce(c.email, 0) AS BIGINT) AS email,
  CAST(coalesce(c.referral, 0) AS BIGINT) AS referral,
  CAST(coalesce(c.unassigned, 0) AS BIGINT) AS unassigned,
  CAST(coalesce(c.total_sessions, 0) AS BIGINT) AS total_sessions,
  CAST(coalesce(d.mobile_sessions, 0) AS BIGINT) AS mobile_sessions,
  CAST(coalesce(d.desktop_sessions, 0) AS BIGINT) AS desktop_sessions,
  CAST(coalesce(d.tablet_sessions, 0) AS BIGINT) AS tablet_sessions,
  CAST(coalesce(d.device_sessions, 0) AS BIGINT) AS device_sessions
FROM c FULL OUTER JOIN d ON c.report_date = d.report_date
