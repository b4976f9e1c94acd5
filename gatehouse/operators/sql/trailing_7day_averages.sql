-- uses: daily_combined_summary
SELECT d.activity_date,
  CAST(sum(coalesce(w.tickets_sold, 0)) AS DOUBLE) / 7.0 AS tickets_7d_avg,
  CAST(sum(coalesce(CAST(w.net_revenue AS DECIMAL(28,6)), 0)) AS DOUBLE) / 7.0 AS net_7d_avg,
  CAST(sum(coalesce(w.total_checkins, 0)) AS DOUBLE) / 7.0 AS checkins_7d_avg
FROM daily_combined_summary d
JOIN daily_combined_summary w
  ON w.activity_date BETWEEN d.activity_date - INTERVAL 6 DAY AND d.activity_date
GROUP BY d.activity_date
