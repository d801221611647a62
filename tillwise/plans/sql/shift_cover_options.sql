WITH shifts AS (
  SELECT site_id, staff_id, date, COUNT(*) * 0.5 AS hours FROM rostered GROUP BY ALL
), totals AS (
  SELECT staff_id, SUM(hours) AS hours FROM shifts GROUP BY staff_id
), free AS (
  SELECT r.staff_id, r.date, w.staff_id AS cover_id
  FROM rostered r JOIN workable w ON w.site_id = r.site_id AND w.date = r.date AND w.slot_pos = r.slot_pos
  JOIN shifts s ON s.staff_id = r.staff_id AND s.date = r.date
  GROUP BY r.staff_id, r.date, w.staff_id, s.hours
  HAVING COUNT(*) = 2 * s.hours
), covers AS (
  SELECT s.staff_id, s.date, f.cover_id, COALESCE(t.hours, 0) + s.hours AS cover_hours, s.hours * l.rate AS cover_cost
  FROM shifts s JOIN free f ON f.staff_id = s.staff_id AND f.date = s.date
  JOIN hour_limits l ON l.staff_id = f.cover_id LEFT JOIN totals t ON t.staff_id = f.cover_id
  WHERE NOT EXISTS (SELECT 1 FROM shifts o WHERE o.staff_id = f.cover_id AND o.date = s.date)
    AND COALESCE(t.hours, 0) + s.hours <= l.cap_hours
)
SELECT s.site_id, s.staff_id, s.date, CAST(s.hours AS DOUBLE) AS shift_hours, c.cover_id,
       CAST(c.cover_hours AS DOUBLE) AS cover_hours, CAST(c.cover_cost AS DOUBLE) AS cover_cost
FROM shifts s LEFT JOIN covers c ON c.staff_id = s.staff_id AND c.date = s.date
