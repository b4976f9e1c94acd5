SELECT event_id, name AS event_name, CAST(timezone('UTC', TRY_CAST("start" AS TIMESTAMPTZ)) AS DATE) AS event_date,
  "start" AS event_start, "end" AS event_end, parent_id
FROM event_docs
