WITH shapes AS (
  SELECT CAST(f AS INTEGER) AS first_slot, CAST(l AS INTEGER) AS last_slot, CAST(b AS INTEGER) AS break_slot
  FROM range(30) t1(f), range(30) t2(l), (SELECT NULL AS b UNION ALL SELECT * FROM range(30)) t3(b)
  WHERE l >= f AND l - f + 1 <= 16 AND (b IS NULL OR (b > f AND b < l))
), legal AS (
  SELECT *, CAST(last_slot - first_slot + 1 - (break_slot IS NOT NULL)::INTEGER AS INTEGER) AS worked_slots
  FROM shapes
  WHERE last_slot - first_slot + 1 - (break_slot IS NOT NULL)::INTEGER >= 6
    AND CASE WHEN break_slot IS NULL THEN last_slot - first_slot + 1
             ELSE GREATEST(break_slot - first_slot, last_slot - break_slot) END <= 12
), free AS (SELECT site_id, staff_id, date, list(slot_pos) AS pos FROM workable GROUP BY ALL)
SELECT f.site_id, f.staff_id, f.date, s.first_slot, s.last_slot, s.break_slot, s.worked_slots,
       0.5 * m.hourly_rate * s.worked_slots AS cost
FROM free f JOIN legal s
  ON len(list_filter(range(s.first_slot, s.last_slot + 1), lambda p: p IS DISTINCT FROM s.break_slot AND NOT list_contains(f.pos, p))) = 0
JOIN staff_members m ON m.staff_id = f.staff_id
