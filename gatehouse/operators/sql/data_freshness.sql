WITH n AS (
  SELECT 'raw_tickets' AS table_name, max(ingested_at) FILTER (WHERE ingested_at <= TIMESTAMPTZ '2026-11-16 12:00:00+00') AS newest FROM raw_tickets
  UNION ALL SELECT 'raw_transactions', max(ingested_at) FILTER (WHERE ingested_at <= TIMESTAMPTZ '2026-11-16 12:00:00+00') FROM raw_transactions
  UNION ALL SELECT 'raw_scans', max(ingested_at) FILTER (WHERE ingested_at <= TIMESTAMPTZ '2026-11-16 12:00:00+00') FROM raw_scans
  UNION ALL SELECT 'web_reports', max(fetched_at) FILTER (WHERE fetched_at <= TIMESTAMPTZ '2026-11-16 12:00:00+00') FROM web_reports
)
SELECT table_name, newest,
  CAST(epoch_us(TIMESTAMPTZ '2026-11-16 12:00:00+00') - epoch_us(newest) AS DOUBLE) / 3.6e9 AS age_hours,
  newest IS NULL OR CAST(epoch_us(TIMESTAMPTZ '2026-11-16 12:00:00+00') - epoch_us(newest) AS DOUBLE) / 3.6e9 > 26 AS stale
FROM n
