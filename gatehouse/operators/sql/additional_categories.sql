-- uses: _fact
SELECT
  count(*) FILTER (WHERE NOT is_complimentary AND ticket_category = 'package') AS gift_card_tickets,
  CAST(coalesce(sum(CAST(net_price AS DECIMAL(28,6)))
       FILTER (WHERE NOT is_complimentary AND ticket_category = 'package'), 0) AS DOUBLE) AS gift_card_net,
  count(*) FILTER (WHERE channel_group = 'Groups') AS group_tickets,
  CAST(coalesce(sum(CAST(net_price AS DECIMAL(28,6))) FILTER (WHERE channel_group = 'Groups'), 0) AS DOUBLE) AS group_net
FROM _fact
WHERE purchase_date = DATE '2026-11-15'
