SELECT site_id, date, printf('%02d:%02d:%02d', slot_s // 3600, (slot_s % 3600) // 60, slot_s % 60) AS slot_start,
       CAST(bills AS BIGINT) AS bills
FROM slot_counts
