-- uses: _legacy_typed
WITH folded AS (
  SELECT scan_code,
    arg_min_null(ticket_type, line_no) FILTER (WHERE audit_action = 'purchased') AS ticket_type,
    arg_min_null(event_name, line_no) FILTER (WHERE audit_action = 'purchased') AS event_name,
    arg_min_null(identity_email_hash, line_no) FILTER (WHERE audit_action = 'purchased') AS email_hash,
    arg_min_null(before_discounts_price, line_no) FILTER (WHERE audit_action = 'purchased') AS gross,
    arg_min_null(revenue, line_no) FILTER (WHERE audit_action = 'purchased') AS net,
    arg_min_null(by_identity, line_no) FILTER (WHERE audit_action = 'purchased') AS by_identity,
    arg_min_null(occurred_on, line_no) FILTER (WHERE audit_action = 'purchased') AS purchased_at,
    count(*) FILTER (WHERE audit_action = 'purchased') AS purchases,
    min(occurred_on) FILTER (WHERE audit_action = 'redeemed') AS first_checkin_at,
    min(occurred_on) FILTER (WHERE audit_action = 'refunded') AS refunded_at
  FROM _legacy_typed WHERE scan_code IS NOT NULL GROUP BY scan_code
)
SELECT 'TKT-' || scan_code AS ticket_id,
  'TKT-EVENT-' || regexp_replace(event_name, '[^A-Za-z0-9]', '', 'g') AS event_id,
  email_hash AS customer_email_hash,
  gross AS gross_price,
  net AS net_price,
  (gross = 0 OR ticket_type LIKE '%Comp%') AS is_complimentary,
  CASE WHEN by_identity IN ('Kiosk User', 'Box Office') THEN 'Retail / Box Office'
       WHEN by_identity = 'Ticketure Web' THEN 'Web Sales'
       WHEN by_identity = 'Nliven Partner Sales' THEN 'OTA'
       ELSE 'Other' END AS channel_group,
  purchased_at,
  first_checkin_at,
  first_checkin_at IS NOT NULL AS was_redeemed,
  refunded_at,
  CASE WHEN refunded_at IS NOT NULL THEN 'refunded'
       WHEN (gross = 0 OR ticket_type LIKE '%Comp%') THEN 'complimentary'
       ELSE 'paid' END AS cashflow_status
FROM folded WHERE purchases > 0
