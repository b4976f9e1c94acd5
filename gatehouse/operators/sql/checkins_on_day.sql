-- uses: _fact
SELECT DATE '2026-11-15' AS checkin_date,
  count(*) AS total,
  count(*) FILTER (WHERE NOT is_complimentary) AS paid,
  count(*) FILTER (WHERE is_complimentary) AS comp
FROM _fact
WHERE checkin_date = DATE '2026-11-15'
