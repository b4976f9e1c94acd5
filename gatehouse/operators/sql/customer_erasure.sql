WITH first_order AS (
    SELECT customer_email AS email FROM raw_transactions WHERE trim(customer_email, e' \t\n\r') <> '' ORDER BY transaction_id, customer_email LIMIT 1
), wanted AS (SELECT lower(trim(email, e' \t\n\r')) AS email FROM first_order),
orders AS (SELECT transaction_id FROM raw_transactions, wanted WHERE lower(trim(customer_email, e' \t\n\r')) = email),
tickets AS (SELECT ticket_id FROM raw_tickets, wanted WHERE lower(trim(customer_email, e' \t\n\r')) = email),
flagged AS (
    SELECT 'raw_transactions' AS table_name, transaction_id IN (FROM orders) AS gone FROM raw_transactions
    UNION ALL SELECT 'raw_tickets', ticket_id IN (FROM tickets) FROM raw_tickets
    UNION ALL SELECT 'raw_scans', ticket_id IN (FROM tickets) FROM raw_scans
    UNION ALL SELECT 'legacy_audit', coalesce(lower(trim(identity_email, e' \t\n\r')) = (SELECT email FROM wanted), false) FROM legacy_audit
)
SELECT table_name, count(*) FILTER (WHERE gone) AS rows_deleted, count(*) FILTER (WHERE NOT gone) AS rows_kept FROM flagged GROUP BY table_name
