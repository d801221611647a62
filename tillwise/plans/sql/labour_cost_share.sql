WITH worked AS (
  SELECT m.site_id, w.date, COUNT(*) * 0.5 AS hours, SUM(0.5 * COALESCE(m.hourly_rate, 0)) AS wages
  FROM (SELECT DISTINCT staff_id, date, slot_pos FROM schedule WHERE slot_pos BETWEEN 0 AND 29) w
  JOIN staff_members m ON m.staff_id = w.staff_id GROUP BY ALL
), sold AS (
  SELECT site_id, date, CAST(SUM(CAST(total AS DECIMAL(18, 4))) AS DOUBLE) AS revenue FROM pos_lines GROUP BY ALL
), days AS (
  SELECT st.site_id, h.date, CAST(COALESCE(w.hours, 0) AS DOUBLE) AS hours, CAST(COALESCE(w.wages, 0) AS DOUBLE) AS wage_cost,
         COALESCE(s.revenue, 0.0) AS revenue
  FROM (SELECT DISTINCT site_id FROM staff_members) st CROSS JOIN horizon h
  LEFT JOIN worked w ON w.site_id = st.site_id AND w.date = h.date
  LEFT JOIN sold s ON s.site_id = st.site_id AND s.date = h.date
)
SELECT *, CASE WHEN revenue <> 0 THEN 100 * wage_cost / revenue END AS labour_pct,
       CASE WHEN hours <> 0 THEN revenue / hours END AS revenue_per_hour
FROM days
