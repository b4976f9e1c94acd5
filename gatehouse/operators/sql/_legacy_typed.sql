WITH d AS (
  SELECT min(line_no) AS line_no, sheet_name, seller, event_name, ticket_group, ticket_type, gl_code, session_time, identity_name, identity_email, cart_number, order_number, scan_code, occurred_on, audit_action, by_identity, payment_gateway, before_discounts_price, discount_amount, fee_fixed_inside, fee_percent_inside, fee_fixed_outside, fee_percent_outside, before_fees_price, after_fees_price, revenue, fee_refund_fixed, fee_refund_percent, checkout_rules, code_groups, codes
  FROM legacy_audit GROUP BY ALL
),
typed AS (
  SELECT
    line_no,
    CASE WHEN regexp_replace(sheet_name, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') <> '' THEN regexp_replace(sheet_name, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') END AS sheet_name,
    CASE WHEN regexp_replace(seller, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') <> '' THEN regexp_replace(seller, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') END AS seller,
    CASE WHEN regexp_replace(event_name, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') <> '' THEN regexp_replace(event_name, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') END AS event_name,
    CASE WHEN regexp_replace(ticket_group, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') <> '' THEN regexp_replace(ticket_group, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') END AS ticket_group,
    CASE WHEN regexp_replace(ticket_type, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') <> '' THEN regexp_replace(ticket_type, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') END AS ticket_type,
    CASE WHEN regexp_replace(gl_code, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') <> '' THEN regexp_replace(gl_code, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') END AS gl_code,
    CASE WHEN regexp_replace(identity_name, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') <> '' THEN regexp_replace(identity_name, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') END AS identity_name,
    CASE WHEN regexp_replace(cart_number, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') <> '' THEN regexp_replace(cart_number, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') END AS cart_number,
    CASE WHEN regexp_replace(order_number, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') <> '' THEN regexp_replace(order_number, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') END AS order_number,
    CASE WHEN regexp_replace(scan_code, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') <> '' THEN regexp_replace(scan_code, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') END AS scan_code,
    CASE WHEN regexp_replace(audit_action, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') <> '' THEN regexp_replace(audit_action, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') END AS audit_action,
    CASE WHEN regexp_replace(by_identity, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') <> '' THEN regexp_replace(by_identity, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') END AS by_identity,
    CASE WHEN regexp_replace(payment_gateway, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') <> '' THEN regexp_replace(payment_gateway, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') END AS payment_gateway,
    CASE WHEN regexp_replace(checkout_rules, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') <> '' THEN regexp_replace(checkout_rules, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') END AS checkout_rules,
    CASE WHEN regexp_replace(code_groups, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') <> '' THEN regexp_replace(code_groups, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') END AS code_groups,
    CASE WHEN regexp_replace(codes, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') <> '' THEN regexp_replace(codes, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') END AS codes,
    TRY_CAST(CASE WHEN regexp_replace(before_discounts_price, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') <> '' THEN regexp_replace(before_discounts_price, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') END AS DOUBLE) AS before_discounts_price,
    TRY_CAST(CASE WHEN regexp_replace(discount_amount, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') <> '' THEN regexp_replace(discount_amount, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') END AS DOUBLE) AS discount_amount,
    TRY_CAST(CASE WHEN regexp_replace(fee_fixed_inside, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') <> '' THEN regexp_replace(fee_fixed_inside, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') END AS DOUBLE) AS fee_fixed_inside,
    TRY_CAST(CASE WHEN regexp_replace(fee_percent_inside, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') <> '' THEN regexp_replace(fee_percent_inside, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') END AS DOUBLE) AS fee_percent_inside,
    TRY_CAST(CASE WHEN regexp_replace(fee_fixed_outside, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') <> '' THEN regexp_replace(fee_fixed_outside, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') END AS DOUBLE) AS fee_fixed_outside,
    TRY_CAST(CASE WHEN regexp_replace(fee_percent_outside, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') <> '' THEN regexp_replace(fee_percent_outside, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') END AS DOUBLE) AS fee_percent_outside,
    TRY_CAST(CASE WHEN regexp_replace(before_fees_price, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') <> '' THEN regexp_replace(before_fees_price, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') END AS DOUBLE) AS before_fees_price,
    TRY_CAST(CASE WHEN regexp_replace(after_fees_price, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') <> '' THEN regexp_replace(after_fees_price, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') END AS DOUBLE) AS after_fees_price,
    TRY_CAST(CASE WHEN regexp_replace(revenue, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') <> '' THEN regexp_replace(revenue, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') END AS DOUBLE) AS revenue,
    TRY_CAST(CASE WHEN regexp_replace(fee_refund_fixed, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') <> '' THEN regexp_replace(fee_refund_fixed, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') END AS DOUBLE) AS fee_refund_fixed,
    TRY_CAST(CASE WHEN regexp_replace(fee_refund_percent, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') <> '' THEN regexp_replace(fee_refund_percent, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') END AS DOUBLE) AS fee_refund_percent,
    coalesce(try_strptime(CASE WHEN regexp_replace(session_time, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') <> '' THEN regexp_replace(session_time, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') END || ' +0000', '%m/%d/%Y %H:%M %z'), try_strptime(CASE WHEN regexp_replace(session_time, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') <> '' THEN regexp_replace(session_time, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') END || ' +0000', '%Y-%m-%d %H:%M:%S %z'), try_strptime(CASE WHEN regexp_replace(session_time, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') <> '' THEN regexp_replace(session_time, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') END || ' +0000', '%m/%d/%Y %z')) AS session_time,
    coalesce(try_strptime(CASE WHEN regexp_replace(occurred_on, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') <> '' THEN regexp_replace(occurred_on, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') END || ' +0000', '%m/%d/%Y %H:%M %z'), try_strptime(CASE WHEN regexp_replace(occurred_on, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') <> '' THEN regexp_replace(occurred_on, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') END || ' +0000', '%Y-%m-%d %H:%M:%S %z'), try_strptime(CASE WHEN regexp_replace(occurred_on, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') <> '' THEN regexp_replace(occurred_on, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') END || ' +0000', '%m/%d/%Y %z')) AS occurred_on,
    CASE WHEN CASE WHEN regexp_replace(identity_email, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') <> '' THEN regexp_replace(identity_email, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') END IS NOT NULL THEN sha256(lower(CASE WHEN regexp_replace(identity_email, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') <> '' THEN regexp_replace(identity_email, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') END)) END AS identity_email_hash
  FROM d
)
SELECT *, sheet_name AS source_sheet FROM typed
WHERE occurred_on IS NULL OR occurred_on < TIMESTAMPTZ '2025-07-09 00:00:00+00'
