-- uses: _fact
WITH l AS (
  SELECT CAST(checkin_date - purchase_date AS INTEGER) AS lag_days, count(*) AS tickets
  FROM _fact WHERE was_redeemed GROUP BY 1
)
SELECT lag_days, tickets, CAST(tickets AS DOUBLE) / CAST(sum(tickets) OVER () AS DOUBLE) AS share FROM l
