-- uses: _last_click, _fact
SELECT lc.transaction_id, lc.report_date, lc.source, lc.medium, lc.campaign, lc.default_channel_group,
  tx.transaction_id AS order_id, f.ticket_id, f.gross_price, f.net_price, f.was_redeemed, f.purchase_date,
  f.checkin_date, f.channel_group, f.is_complimentary
FROM _last_click lc
JOIN raw_transactions tx ON tx.checkout_id = lc.transaction_id
LEFT JOIN _fact f ON f.transaction_id = tx.transaction_id
