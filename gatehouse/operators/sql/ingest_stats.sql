WITH b AS (SELECT arg_max_null(ingestion_batch_id, (ingested_at, ingestion_batch_id)) AS batch FROM raw_tickets),
src AS (
  SELECT 'tickets' AS source, ticket_id AS k, ingested_at, ingestion_batch_id FROM raw_tickets
  UNION ALL SELECT 'transactions', transaction_id, ingested_at, ingestion_batch_id FROM raw_transactions
  UNION ALL SELECT 'scans', scan_id, ingested_at, ingestion_batch_id FROM raw_scans
),
rows AS (SELECT src.* FROM src, b WHERE src.ingestion_batch_id = b.batch),
starts AS (SELECT source, min(ingested_at) AS t0 FROM rows GROUP BY source),
keys AS (SELECT source, k, count(*) AS n FROM rows GROUP BY source, k),
seen AS (
  SELECT DISTINCT src.source, src.k FROM src JOIN starts ON starts.source = src.source WHERE src.ingested_at < starts.t0
),
per AS (
  SELECT keys.source, sum(keys.n) AS fetched,
    count(*) FILTER (WHERE seen.k IS NULL) AS inserted,
    count(*) FILTER (WHERE seen.k IS NOT NULL) AS updated
  FROM keys LEFT JOIN seen ON seen.source = keys.source AND seen.k = keys.k
  GROUP BY keys.source
)
SELECT s.source, CAST(coalesce(per.fetched, 0) AS BIGINT) AS fetched, coalesce(per.inserted, 0) AS inserted,
  coalesce(per.updated, 0) AS updated
FROM (VALUES ('tickets'), ('transactions'), ('scans')) s(source) LEFT JOIN per ON per.source = s.source
