SELECT w.site_id, w.staff_id, w.date, w.day_of_week, w.slot_pos, s.slot_start
FROM workable w JOIN slots s USING (slot_pos)
