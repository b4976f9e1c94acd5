-- uses: _attributed
SELECT transaction_id, report_date, source, medium, campaign, default_channel_group, order_id, ticket_id,
  gross_price, net_price, was_redeemed, purchase_date, checkin_date
FROM _attributed
