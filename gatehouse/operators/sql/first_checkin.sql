-- uses: _stored_scans
SELECT
  ticket_id,
  min(scan_time) FILTER (WHERE scan_type = 'checkin') AS first_checkin_at,
  arg_min_null(device_id, (scan_time, device_id)) FILTER (WHERE scan_type = 'checkin' AND device_id IS NOT NULL) AS checkin_device,
  count(*) FILTER (WHERE scan_type = 'checkin') AS total_scan_count
FROM _stored_scans
WHERE scan_result = 'approved'
GROUP BY ticket_id
