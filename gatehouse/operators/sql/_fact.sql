-- uses: latest_tickets, latest_transactions, first_checkin
WITH tt AS (
  SELECT ticket_type_id, ticket_name AS type_name, base_price AS type_base_price, ticket_category AS type_category
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY ticket_type_id
      ORDER BY updated_at DESC NULLS LAST, ticket_name DESC NULLS LAST, base_price DESC NULLS LAST,
        ticket_category DESC NULLS LAST, tax_rate DESC NULLS LAST, is_active DESC NULLS LAST
    ) AS rn
    FROM ticket_types WHERE is_active
  ) WHERE rn = 1
),
p AS (
  SELECT sales_channel_id, partner_name AS p_name, partner_type AS p_type, commission_rate AS p_rate,
         net_multiplier_adult AS m_adult, net_multiplier_other AS m_other
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY sales_channel_id
      ORDER BY created_at DESC NULLS LAST, partner_name DESC NULLS LAST, partner_type DESC NULLS LAST,
        connection_type DESC NULLS LAST, commission_rate DESC NULLS LAST, net_multiplier_adult DESC NULLS LAST,
        net_multiplier_other DESC NULLS LAST, is_active DESC NULLS LAST
    ) AS rn
    FROM partners WHERE is_active
  ) WHERE rn = 1
),
ev AS (
  SELECT event_id, event_name FROM (
    SELECT *, row_number() OVER (
      PARTITION BY event_id
      ORDER BY event_name DESC NULLS LAST, event_start DESC NULLS LAST, event_end DESC NULLS LAST,
        daily_capacity DESC NULLS LAST, is_active DESC NULLS LAST
    ) AS rn
    FROM venue_events
  ) WHERE rn = 1
),
ed AS (
  SELECT event_id, CAST(timezone('UTC', TRY_CAST("start" AS TIMESTAMPTZ)) AS DATE) AS doc_event_date FROM event_docs
),
j AS (
  SELECT
    t.*,
    fc.first_checkin_at, fc.checkin_device, fc.total_scan_count,
    tx.customer_email AS tx_email, tx.payment_method, tx.payment_status, tx.inner_charge, tx.outer_charge,
    tx.ticket_count, tx.tax_rate AS tx_tax_rate, tx.updated_at AS tx_updated_at,
    tt.type_name, tt.type_base_price, tt.type_category,
    p.p_name, p.p_type, p.p_rate, p.m_adult, p.m_other,
    ev.event_name, ed.doc_event_date,
    coalesce(tt.type_base_price, t.real_price) AS gross,
    coalesce(tt.type_name, t.ticket_name) AS dname,
    coalesce(tt.type_category, 'other') AS cat,
    (t.undershop_id IS NOT NULL AND tt.type_base_price IS NOT NULL AND t.real_price > 0
      AND abs(t.real_price - tt.type_base_price) > 0.01) AS repriced,
    t.sales_channel_id IN ('sch-web', 'sch-internal-booking', 'sch-pos', 'sch-kiosk') AS own
  FROM latest_tickets t
  LEFT JOIN first_checkin fc ON fc.ticket_id = t.ticket_id
  LEFT JOIN latest_transactions tx ON tx.transaction_id = t.transaction_id
  LEFT JOIN tt ON tt.ticket_type_id = t.ticket_type_id
  LEFT JOIN p ON p.sales_channel_id = t.sales_channel_id
  LEFT JOIN ev ON ev.event_id = t.root_event_id
  LEFT JOIN ed ON ed.event_id = t.event_id
)
SELECT
  ticket_id,
  transaction_id,
  barcode,
  customer_id,
  sha256(lower(regexp_replace(coalesce(tx_email, customer_email),
    '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'))) AS customer_email_hash,
  event_id,
  root_event_id,
  event_name,
  coalesce(doc_event_date, CAST(timezone('America/New_York', first_checkin_at) AS DATE)) AS event_date,
  ticket_type_id,
  dname AS ticket_name,
  cat AS ticket_category,
  category_name,
  slot_start_time,
  sales_channel_id,
  CASE WHEN p_name IS NOT NULL THEN p_name
       WHEN own AND repriced THEN 'Unattributed Partner' END AS partner_name,
  CASE WHEN p_type IS NOT NULL THEN p_type
       WHEN own AND repriced THEN 'unattributed'
       ELSE 'unknown' END AS partner_type,
  CASE WHEN gross = 0 THEN 'Comp'
       WHEN sales_channel_id IN ('sch-pos', 'sch-kiosk') THEN 'Retail / Box Office'
       WHEN p_type = 'ota' THEN 'OTA'
       WHEN lower(dname) LIKE '%pass%' THEN 'Passes'
       WHEN lower(dname) LIKE '%voucher%' OR lower(dname) LIKE '%gift%' THEN 'Vouchers'
       WHEN sales_channel_id = 'sch-internal-booking' THEN 'Groups'
       WHEN sales_channel_id = 'sch-web' AND repriced THEN 'Unattributed Partner'
       WHEN sales_channel_id = 'sch-web' THEN 'Web Sales'
       ELSE 'Other' END AS channel_group,
  gross AS gross_price,
  real_price,
  coalesce(p_rate, 0.0) AS commission_rate,
  CASE WHEN gross = 0 THEN 0.0
       WHEN p_name IS NOT NULL AND cat = 'adult' THEN gross * coalesce(m_adult, 1.0)
       WHEN p_name IS NOT NULL THEN gross * coalesce(m_other, 1.0)
       WHEN own AND repriced THEN real_price
       ELSE gross END AS net_price,
  gross = 0 AS is_complimentary,
  status,
  origin,
  created_at AS purchased_at,
  CAST(timezone('America/New_York', created_at) AS DATE) AS purchase_date,
  payment_method,
  payment_status,
  CAST(nullif(inner_charge, 0) AS DOUBLE) / nullif(CAST(ticket_count AS DOUBLE), 0) AS inner_charge_per_ticket,
  CAST(nullif(outer_charge, 0) AS DOUBLE) / nullif(CAST(ticket_count AS DOUBLE), 0) AS outer_charge_per_ticket,
  tx_tax_rate AS tax_rate,
  first_checkin_at IS NOT NULL AS was_redeemed,
  first_checkin_at,
  CAST(timezone('America/New_York', first_checkin_at) AS DATE) AS checkin_date,
  checkin_device,
  CAST(coalesce(total_scan_count, 0) AS BIGINT) AS total_scan_count,
  ingested_at,
  CASE WHEN payment_status IN ('REFUND', 'POS-CANCELED') THEN 'refund'
       WHEN payment_status = 'DISPUTE' THEN 'dispute'
       WHEN payment_status = 'AWAITING' THEN 'pending'
       WHEN payment_status IS NULL AND gross = 0 THEN 'comp'
       WHEN payment_status = 'EXTERNAL' THEN 'partner_settlement'
       ELSE 'collected' END AS cashflow_status,
  CASE WHEN payment_status IN ('REFUND', 'POS-CANCELED') THEN tx_updated_at END AS refunded_at,
  CASE WHEN payment_status IN ('REFUND', 'POS-CANCELED')
       THEN CAST(timezone('America/New_York', tx_updated_at) AS DATE) END AS refund_date
FROM j
