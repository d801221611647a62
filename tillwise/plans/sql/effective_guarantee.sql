WITH normal AS (
  SELECT m.staff_id, h.date FROM staff_members m JOIN horizon h
    ON h.day_of_week IN (SELECT day_of_week FROM avail_weekly w WHERE w.staff_id = m.staff_id)
), counts AS (
  SELECT n.staff_id, COUNT(*) AS normal_days, COUNT(l.staff_id) AS lost_days
  FROM normal n LEFT JOIN leave_days l ON l.staff_id = n.staff_id AND l.date = n.date GROUP BY n.staff_id
)
SELECT m.site_id, m.staff_id, m.guaranteed_hours_per_fortnight AS guaranteed_hours,
       CAST(COALESCE(c.normal_days, 0) AS INTEGER) AS normal_days, CAST(COALESCE(c.lost_days, 0) AS INTEGER) AS lost_days,
       CASE WHEN COALESCE(c.normal_days, 0) > 0
            THEN CAST(ROUND_EVEN(CAST(m.guaranteed_hours_per_fortnight * (c.normal_days - c.lost_days) / c.normal_days AS DECIMAL(38, 10)), 1) AS DOUBLE)
            ELSE 0.0 END AS floor_hours,
       m.guaranteed_hours_per_fortnight + 16 AS cap_hours
FROM staff_members m LEFT JOIN counts c USING (staff_id)
