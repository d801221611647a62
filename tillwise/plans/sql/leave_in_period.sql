WITH l AS (
  SELECT staff_id, COUNT(DISTINCT leave_date) AS n, string_agg(DISTINCT lower(leave_type), ', ' ORDER BY lower(leave_type)) AS types
  FROM staff_leave WHERE leave_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-14' GROUP BY staff_id
)
SELECT m.site_id, m.staff_id, CAST(COALESCE(l.n, 0) AS BIGINT) AS leave_days, COALESCE(l.types, '') AS types
FROM staff_members m LEFT JOIN l USING (staff_id)
