SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY ticket_id
    ORDER BY ingested_at DESC NULLS LAST, updated_at DESC NULLS LAST, ingestion_batch_id DESC NULLS LAST,
      transaction_id DESC NULLS LAST, barcode DESC NULLS LAST, secret DESC NULLS LAST, customer_id DESC NULLS LAST,
      customer_name DESC NULLS LAST, customer_firstname DESC NULLS LAST, customer_lastname DESC NULLS LAST,
      customer_email DESC NULLS LAST, event_id DESC NULLS LAST, root_event_id DESC NULLS LAST,
      ticket_type_id DESC NULLS LAST, ticket_name DESC NULLS LAST, category_name DESC NULLS LAST,
      category_ref DESC NULLS LAST, real_price DESC NULLS LAST, regular_price DESC NULLS LAST,
      currency DESC NULLS LAST, status DESC NULLS LAST, ticket_type DESC NULLS LAST, delivery_type DESC NULLS LAST,
      cart_item_id DESC NULLS LAST, checkout_id DESC NULLS LAST, origin DESC NULLS LAST,
      sales_channel_id DESC NULLS LAST, undershop_id DESC NULLS LAST, seller_id DESC NULLS LAST,
      slot_id DESC NULLS LAST, slot_start_time DESC NULLS LAST, personalized DESC NULLS LAST,
      claimed DESC NULLS LAST, expired DESC NULLS LAST, created_at DESC NULLS LAST
  ) AS rn
  FROM raw_tickets
) WHERE rn = 1
