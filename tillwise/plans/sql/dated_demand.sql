SELECT site_id, date, day_of_week, slot_pos, slot_start, required FROM dated_demand
