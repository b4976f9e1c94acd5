WITH bodies AS (
    SELECT page_id, endpoint, fetched_at, try_cast(body AS JSON) AS body FROM api_pages
), arrays AS (
    SELECT page_id, endpoint, fetched_at,
           CASE WHEN coalesce(json_type(body, '$.rows'), 'NULL') = 'NULL' THEN body -> '$.docs' ELSE body -> '$.rows' END AS records
    FROM bodies
), records AS (
    SELECT page_id, endpoint, fetched_at, generate_subscripts(from_json(records, '["json"]'), 1) AS place, unnest(from_json(records, '["json"]')) AS r
    FROM arrays WHERE json_type(records) = 'ARRAY'
)
SELECT endpoint, r ->> '$._id' AS record_id, page_id, fetched_at, r ->> '$.eventId' AS event_id,
       r ->> '$.salesChannelId' AS sales_channel_id, r ->> '$.status' AS status, try_cast(r ->> '$.realPrice' AS DOUBLE) AS real_price,
       try_cast(r ->> '$.createdAt' AS TIMESTAMPTZ) AS created_at, try_cast(r ->> '$.updatedAt' AS TIMESTAMPTZ) AS updated_at
FROM records
WHERE r ->> '$._id' <> ''
QUALIFY row_number() OVER (PARTITION BY endpoint, record_id ORDER BY fetched_at DESC, page_id DESC, place DESC) = 1
