SELECT staff_id, date, slot_pos FROM schedule WHERE date = DATE '2024-01-03'
