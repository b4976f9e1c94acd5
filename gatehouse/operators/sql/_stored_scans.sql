SELECT scan_id, ticket_id, scan_time, device_id, scan_type, scan_result, ingested_at FROM (
  SELECT *, row_number() OVER (
    PARTITION BY scan_id
    ORDER BY ingested_at ASC NULLS LAST, ticket_id ASC NULLS FIRST, scan_time ASC NULLS FIRST,
      device_id ASC NULLS FIRST, scan_type ASC NULLS FIRST, scan_result ASC NULLS FIRST
  ) AS rn
  FROM raw_scans
) WHERE rn = 1
