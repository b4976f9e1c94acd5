SELECT *, CAST(floor((CAST(timezone('America/New_York', updated_at) AS DATE) - DATE '2026-11-15') / 7) AS INTEGER) AS chunk
FROM raw_tickets
WHERE CAST(timezone('America/New_York', updated_at) AS DATE) BETWEEN DATE '2026-11-15' AND DATE '2026-11-15'
