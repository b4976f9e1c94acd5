-- uses: _fact
SELECT ticket_id, transaction_id, ticket_name, sales_channel_id, first_checkin_at, checkin_device,
  total_scan_count, purchase_date
FROM _fact
WHERE total_scan_count > 5 AND checkin_date >= DATE '2026-11-16' - INTERVAL 7 DAY
