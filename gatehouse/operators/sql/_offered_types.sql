SELECT event_id, fetched_at, pos, t._id AS _id, t.name AS name, t.price AS price, t.taxRate AS tax, t.active AS active
FROM (
  SELECT event_id, fetched_at, unnest(ticket_types) AS t, generate_subscripts(ticket_types, 1) AS pos FROM event_docs
)
