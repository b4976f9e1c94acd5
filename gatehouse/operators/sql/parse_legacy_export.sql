-- uses: _legacy_typed
SELECT line_no, scan_code, audit_action, occurred_on, session_time, identity_email_hash, by_identity,
  before_discounts_price, revenue, source_sheet
FROM _legacy_typed
