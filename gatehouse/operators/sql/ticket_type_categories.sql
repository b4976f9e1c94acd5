-- uses: _offered_types
WITH n AS (
  SELECT DISTINCT ticket_name, base_price FROM (
    SELECT ticket_name, base_price FROM ticket_types UNION ALL SELECT name, price FROM _offered_types)
)
SELECT ticket_name, base_price,
  CASE WHEN ticket_name IS NULL THEN 'other'
       WHEN base_price = 0 THEN 'comp'
       WHEN lower(ticket_name) LIKE '%child%' THEN 'child'
       WHEN lower(ticket_name) LIKE '%youth%' THEN 'youth'
       WHEN lower(ticket_name) LIKE '%senior%' THEN 'senior'
       WHEN lower(ticket_name) LIKE '%student%' THEN 'student'
       WHEN lower(ticket_name) LIKE '%ada%' THEN 'ada'
       WHEN lower(ticket_name) LIKE '%vip%' THEN 'vip'
       WHEN lower(ticket_name) LIKE '%package%' OR lower(ticket_name) LIKE '%date night%'
         OR lower(ticket_name) LIKE '%family%' THEN 'package'
       WHEN lower(ticket_name) LIKE '%adult%' OR lower(ticket_name) = 'general admission' THEN 'adult'
       ELSE 'other' END AS webhook_category,
  CASE WHEN lower(ticket_name) LIKE '%adult%' THEN 'adult'
       WHEN lower(ticket_name) LIKE '%youth%' OR lower(ticket_name) LIKE '%child%' OR lower(ticket_name) LIKE '%kid%' THEN 'youth'
       WHEN lower(ticket_name) LIKE '%senior%' THEN 'senior'
       WHEN lower(ticket_name) LIKE '%student%' THEN 'student'
       WHEN lower(ticket_name) LIKE '%infant%' OR lower(ticket_name) LIKE '%baby%' OR lower(ticket_name) LIKE '%toddler%' THEN 'infant'
       ELSE 'other' END AS seed_category
FROM n
