WITH ids AS (
  SELECT DISTINCT root_event_id AS event_id FROM raw_tickets
  WHERE root_event_id IS NOT NULL AND root_event_id <> ''
    AND root_event_id NOT IN (SELECT event_id FROM venue_events WHERE event_id IS NOT NULL)
)
SELECT d.event_id, d.name AS event_name, TRY_CAST(d."start" AS TIMESTAMPTZ) AS event_start,
  TRY_CAST(d."end" AS TIMESTAMPTZ) AS event_end, CAST(NULL AS BIGINT) AS daily_capacity, TRUE AS is_active
FROM ids JOIN event_docs d ON d.event_id = ids.event_id
