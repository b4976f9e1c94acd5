SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY updated_at DESC NULLS LAST, ingested_at DESC NULLS LAST, ingestion_batch_id DESC NULLS LAST,
      seller_id DESC NULLS LAST, customer_id DESC NULLS LAST, event_id DESC NULLS LAST,
      customer_name DESC NULLS LAST, customer_firstname DESC NULLS LAST, customer_lastname DESC NULLS LAST,
      customer_email DESC NULLS LAST, customer_phone DESC NULLS LAST, customer_street DESC NULLS LAST,
      customer_city DESC NULLS LAST, customer_state DESC NULLS LAST, customer_country DESC NULLS LAST,
      customer_postal DESC NULLS LAST, ticket_count DESC NULLS LAST, currency DESC NULLS LAST,
      regular_price DESC NULLS LAST, real_price DESC NULLS LAST, payment_charge DESC NULLS LAST,
      inner_charge DESC NULLS LAST, outer_charge DESC NULLS LAST, payment_method DESC NULLS LAST,
      payment_status DESC NULLS LAST, status DESC NULLS LAST, origin DESC NULLS LAST,
      sales_channel_id DESC NULLS LAST, undershop_id DESC NULLS LAST, checkout_id DESC NULLS LAST,
      tax_rate DESC NULLS LAST, tickets_json DESC NULLS LAST, created_at DESC NULLS LAST
  ) AS rn
  FROM raw_transactions
) WHERE rn = 1
