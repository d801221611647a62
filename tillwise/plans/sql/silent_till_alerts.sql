SELECT site_id, date, strftime(TIMESTAMP '2000-01-01 10:00:00' + INTERVAL 30 MINUTE * min(slot_pos), '%H:%M') AS silent_from,
       strftime(TIMESTAMP '2000-01-01 10:00:00' + INTERVAL 30 MINUTE * (max(slot_pos) + 1), '%H:%M') AS silent_to,
       CAST(count(*) AS INTEGER) AS silent_slots
FROM (
  SELECT *, slot_pos - row_number() OVER (PARTITION BY site_id, date ORDER BY slot_pos) AS run
  FROM (SELECT site_id, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM staged GROUP BY site_id)
  CROSS JOIN slots
  WHERE (site_id, date, slot_s) NOT IN (SELECT (site_id, date, time_s - time_s % 1800) FROM staged WHERE time_s IS NOT NULL)
)
GROUP BY site_id, date, run HAVING count(*) >= 2
