WITH need AS (
  SELECT site_id, CAST(rate AS INTEGER) AS service_rate, CAST(GREATEST(1, CEIL(p75_bills / rate)) AS INTEGER) AS people
  FROM slot_demand CROSS JOIN range(2, 9) r(rate) WHERE slot_start <> '01:00:00'
),
capacity AS (
  SELECT site_id, SUM(guaranteed_hours_per_fortnight + 16) AS hours FROM staff_members GROUP BY site_id
)
SELECT site_id, service_rate, SUM(people) * 0.5::DOUBLE AS weekly_hours, MAX(people) AS peak_people,
       100 * SUM(people)::DOUBLE / NULLIF(ANY_VALUE(hours), 0) AS capacity_pct
FROM need LEFT JOIN capacity USING (site_id) GROUP BY ALL
