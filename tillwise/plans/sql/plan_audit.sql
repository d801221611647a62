WITH runs AS (
  SELECT staff_id, date, COUNT(*) AS n
  FROM (SELECT *, slot_pos - row_number() OVER (PARTITION BY staff_id, date ORDER BY slot_pos) AS run FROM rostered)
  GROUP BY staff_id, date, run
), days AS (
  SELECT r.site_id, r.staff_id, r.date, COUNT(*) AS n, MAX(r.slot_pos) - MIN(r.slot_pos) + 1 AS span,
         BOOL_OR(w.staff_id IS NULL) AS unavailable
  FROM rostered r LEFT JOIN workable w ON w.staff_id = r.staff_id AND w.date = r.date AND w.slot_pos = r.slot_pos
  GROUP BY ALL
), broken AS (
  SELECT d.site_id, d.staff_id, d.date, unnest(list_filter([
           CASE WHEN unavailable THEN 'C2' END,
           CASE WHEN EXISTS (SELECT 1 FROM runs r WHERE r.staff_id = d.staff_id AND r.date = d.date AND r.n > 12) THEN 'C3' END,
           CASE WHEN span > 16 THEN 'C4' END, CASE WHEN span - d.n > 1 THEN 'C7' END, CASE WHEN d.n < 6 THEN 'C8' END],
         lambda x: x IS NOT NULL)) AS rule
  FROM days d
), worked AS (
  SELECT site_id, date, slot_pos, COUNT(*) AS people FROM rostered GROUP BY ALL
), hours AS (
  SELECT l.*, COALESCE(r.n, 0) * 0.5 AS hours
  FROM hour_limits l LEFT JOIN (SELECT staff_id, COUNT(*) AS n FROM rostered GROUP BY staff_id) r USING (staff_id)
)
SELECT DISTINCT 'bad row' AS finding, m.site_id, s.staff_id, s.date, s.slot_pos, CAST(NULL AS DOUBLE) AS amount
FROM schedule s LEFT JOIN staff_members m ON m.staff_id = s.staff_id
WHERE m.staff_id IS NULL OR s.date NOT IN (SELECT date FROM horizon) OR s.slot_pos NOT BETWEEN 0 AND 29
UNION ALL
SELECT rule, site_id, staff_id, date, NULL, NULL FROM broken
UNION ALL
SELECT 'short', d.site_id, NULL, d.date, d.slot_pos, CAST(d.required - COALESCE(w.people, 0) AS DOUBLE)
FROM dated_demand d LEFT JOIN worked w ON w.site_id = d.site_id AND w.date = d.date AND w.slot_pos = d.slot_pos
WHERE COALESCE(w.people, 0) < d.required
UNION ALL
SELECT CASE WHEN hours < floor_hours THEN 'below floor' ELSE 'above cap' END, site_id, staff_id, NULL, NULL, CAST(hours AS DOUBLE)
FROM hours WHERE hours < floor_hours - 0.01 OR hours > cap_hours + 0.01
