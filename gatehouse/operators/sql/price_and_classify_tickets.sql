-- uses: _fact
SELECT ticket_id, gross_price, net_price, is_complimentary, partner_name, partner_type, channel_group, cashflow_status
FROM _fact
