-- uses: _fact
SELECT ticket_id, transaction_id, customer_email_hash, event_id, root_event_id, ticket_type_id,
  sales_channel_id, partner_name, partner_type, gross_price, real_price, net_price, is_complimentary,
  status, purchased_at, purchase_date, payment_status, inner_charge_per_ticket, outer_charge_per_ticket,
  was_redeemed, first_checkin_at, checkin_date, checkin_device, total_scan_count, channel_group,
  cashflow_status, refunded_at, event_name, event_date
FROM _fact
