-- uses: _attributed
SELECT campaign, channel_group,
  count(DISTINCT order_id) AS orders,
  count(DISTINCT ticket_id) AS tickets_sold,
  count(DISTINCT ticket_id) FILTER (WHERE was_redeemed) AS tickets_redeemed,
  CAST(sum(CAST(gross_price AS DECIMAL(28,6))) AS DOUBLE) AS gross_revenue,
  CAST(sum(CAST(net_price AS DECIMAL(28,6))) AS DOUBLE) AS net_revenue,
  count(DISTINCT ticket_id) FILTER (WHERE is_complimentary) AS comp_tickets,
  CAST(count(DISTINCT ticket_id) FILTER (WHERE was_redeemed) AS DOUBLE) / nullif(CAST(count(DISTINCT ticket_id) AS DOUBLE), 0) AS redemption_rate,
  CAST(sum(CAST(gross_price AS DECIMAL(28,6))) AS DOUBLE) / nullif(CAST(count(DISTINCT ticket_id) AS DOUBLE), 0) AS avg_ticket_price,
  CAST(sum(checkin_date - purchase_date) FILTER (WHERE was_redeemed) AS DOUBLE)
    / nullif(CAST(count(*) FILTER (WHERE was_redeemed AND checkin_date IS NOT NULL AND purchase_date IS NOT NULL) AS DOUBLE), 0) AS avg_days_to_visit,
  CAST(count(DISTINCT ticket_id) FILTER (WHERE purchase_date < DATE '2026-11-09' AND NOT coalesce(was_redeemed, FALSE)) AS DOUBLE)
    / nullif(CAST(count(DISTINCT ticket_id) FILTER (WHERE purchase_date < DATE '2026-11-09') AS DOUBLE), 0) AS no_show_rate
FROM _attributed
WHERE ticket_id IS NOT NULL
GROUP BY campaign, channel_group
