-- uses: _fact
SELECT refund_date, channel_group, partner_name,
  count(*) AS refunded_tickets,
  count(DISTINCT transaction_id) AS refunded_orders,
  CAST(sum(CAST(gross_price AS DECIMAL(28,6))) AS DOUBLE) AS gross_refunded,
  CAST(sum(CAST(net_price AS DECIMAL(28,6))) AS DOUBLE) AS net_refunded
FROM _fact
WHERE refunded_at IS NOT NULL
GROUP BY ALL
