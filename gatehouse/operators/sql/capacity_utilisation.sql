-- uses: _fact
WITH cap AS (
  SELECT event_id, daily_capacity FROM (
    SELECT *, row_number() OVER (
      PARTITION BY event_id
      ORDER BY event_name DESC NULLS LAST, event_start DESC NULLS LAST, event_end DESC NULLS LAST,
        daily_capacity DESC NULLS LAST, is_active DESC NULLS LAST) AS rn
    FROM venue_events) WHERE rn = 1
),
d AS (SELECT root_event_id, checkin_date, count(*) AS checkins FROM _fact WHERE was_redeemed GROUP BY ALL)
SELECT d.root_event_id, d.checkin_date, d.checkins, cap.daily_capacity AS capacity,
  CAST(d.checkins AS DOUBLE) / nullif(CAST(cap.daily_capacity AS DOUBLE), 0) AS utilisation
FROM d LEFT JOIN cap ON cap.event_id = d.root_event_id
