-- uses: _fact
SELECT event_date,
  count(*) AS event_tickets,
  count(*) FILTER (WHERE NOT is_complimentary) AS event_paid,
  count(*) FILTER (WHERE NOT is_complimentary AND was_redeemed) AS event_redeemed,
  CAST(count(*) FILTER (WHERE NOT is_complimentary AND was_redeemed) AS DOUBLE)
     / nullif(CAST(count(*) FILTER (WHERE NOT is_complimentary) AS DOUBLE), 0) AS event_redemption_rate
FROM _fact
WHERE event_date IS NOT NULL
GROUP BY event_date
