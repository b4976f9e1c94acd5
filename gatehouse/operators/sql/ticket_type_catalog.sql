-- uses: _offered_types
SELECT _id AS ticket_type_id,
  arg_min_null(name, (fetched_at, event_id, pos)) AS first_name,
  arg_min_null(price, (fetched_at, event_id, pos)) AS first_price,
  arg_min_null(event_id, (fetched_at, event_id, pos)) AS first_event_id,
  count(DISTINCT event_id) AS events,
  count(*) AS occurrences
FROM _offered_types WHERE _id IS NOT NULL GROUP BY _id
