-- uses: _offered_types
WITH f AS (
  SELECT _id AS ticket_type_id,
    arg_min_null(name, (fetched_at, event_id, pos)) AS ticket_name,
    arg_min_null(price, (fetched_at, event_id, pos)) AS base_price,
    arg_min_null(tax, (fetched_at, event_id, pos)) AS tax,
    arg_min_null(active, (fetched_at, event_id, pos)) AS active,
    count(*) AS occurrences
  FROM _offered_types WHERE _id IS NOT NULL GROUP BY _id
)
SELECT ticket_type_id, ticket_name, base_price,
  CASE WHEN lower(ticket_name) LIKE '%adult%' THEN 'adult'
       WHEN lower(ticket_name) LIKE '%youth%' OR lower(ticket_name) LIKE '%child%' OR lower(ticket_name) LIKE '%kid%' THEN 'youth'
       WHEN lower(ticket_name) LIKE '%senior%' THEN 'senior'
       WHEN lower(ticket_name) LIKE '%student%' THEN 'student'
       WHEN lower(ticket_name) LIKE '%infant%' OR lower(ticket_name) LIKE '%baby%' OR lower(ticket_name) LIKE '%toddler%' THEN 'infant'
       ELSE 'other' END AS ticket_category,
  coalesce(tax, 0.0) AS tax_rate,
  coalesce(active, TRUE) AS is_active,
  occurrences
FROM f
