SELECT site_id, day_of_week, slot_start, avg_bills, p75_bills, min_staff FROM slot_staff
