-- uses: _fact, budget_load
SELECT DISTINCT activity_date FROM (
  SELECT purchase_date AS activity_date FROM _fact
  UNION ALL SELECT checkin_date FROM _fact
  UNION ALL SELECT budget_date FROM budget_load
) WHERE activity_date IS NOT NULL
