WITH newest AS (
    SELECT content FROM partner_seed WHERE json_type(try_cast(content AS JSON)) = 'ARRAY' ORDER BY uploaded_at DESC, seed_id DESC LIMIT 1
), partners AS (SELECT unnest(from_json(content, '["json"]')) AS p FROM newest)
SELECT p ->> '$.sales_channel_id' AS sales_channel_id, p ->> '$.partner_name' AS partner_name, p ->> '$.partner_type' AS partner_type,
       p ->> '$.connection_type' AS connection_type, try_cast(p ->> '$.commission_rate' AS DOUBLE) AS commission_rate,
       try_cast(p ->> '$.net_multiplier_adult' AS DOUBLE) AS net_multiplier_adult,
       try_cast(p ->> '$.net_multiplier_other' AS DOUBLE) AS net_multiplier_other, p ->> '$.notes' AS notes, true AS is_active,
       TIMESTAMPTZ '2026-11-16 12:00:00+00' AS created_at, TIMESTAMPTZ '2026-11-16 12:00:00+00' AS updated_at
FROM partners WHERE json_type(p) = 'OBJECT'
