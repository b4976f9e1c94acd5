-- uses: job_health_from_logs
WITH t(job) AS (VALUES ('Transform 1: Tickets'), ('Transform 2: Daily Revenue'), ('Transform 3: Daily Capacity'),
                       ('Transform 4: Campaign Attribution')),
latest AS (
  SELECT job, arg_max_null(state, (ts, entry_id)) AS state, max(ts) AS run_time, count(*) AS runs
  FROM monitor_entries WHERE kind = 'run' GROUP BY job
),
per AS (
  SELECT t.job,
    CASE WHEN latest.runs IS NULL THEN 'NO_RUN' WHEN latest.state = 'FAILED' THEN 'FAILED' ELSE 'OK' END AS status,
    latest.state, latest.run_time
  FROM t LEFT JOIN latest ON latest.job = t.job
)
SELECT job, status, state, run_time,
  (SELECT count(*) FROM (SELECT status FROM per UNION ALL SELECT status FROM job_health_from_logs) WHERE status = 'FAILED') AS failures
FROM per
