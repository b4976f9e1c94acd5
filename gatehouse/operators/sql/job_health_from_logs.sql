WITH jobs(job) AS (VALUES ('ticketing-ingest'), ('web-ingest'), ('search-ingest'), ('ticketing-webhook'),
                          ('daily-digest'), ('chat-summary')),
recent AS (
  SELECT * FROM monitor_entries
  WHERE kind = 'log' AND ts > TIMESTAMPTZ '2026-11-16 09:00:00+00' AND ts <= TIMESTAMPTZ '2026-11-16 12:00:00+00'
),
per AS (
  SELECT job,
    bool_or(severity = 'ERROR') AS err,
    bool_or(coalesce(starts_with(message, 'Complete:'), FALSE)) AS done,
    arg_max_null(message, (ts, entry_id)) AS last_message,
    max(ts) AS last_ts
  FROM recent GROUP BY job
)
SELECT jobs.job,
  CASE WHEN coalesce(per.err, FALSE) THEN 'FAILED' WHEN coalesce(per.done, FALSE) THEN 'OK' ELSE 'NO_RUN' END AS status,
  substring(per.last_message, 1, 200) AS last_message,
  per.last_ts
FROM jobs LEFT JOIN per ON per.job = jobs.job
