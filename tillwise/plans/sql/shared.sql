parsed AS (
  SELECT p.*,
         regexp_matches(p.transaction_time, '^\s*(?:\d{4}-\d{2}-\d{2}[ T])?(\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d+)?)?\s*$') AS hit,
         TRY_CAST(regexp_extract(p.transaction_time, '^\s*(?:\d{4}-\d{2}-\d{2}[ T])?(\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d+)?)?\s*$', 1) AS INTEGER) AS hh,
         TRY_CAST(regexp_extract(p.transaction_time, '^\s*(?:\d{4}-\d{2}-\d{2}[ T])?(\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d+)?)?\s*$', 2) AS INTEGER) AS mi,
         COALESCE(TRY_CAST(regexp_extract(p.transaction_time, '^\s*(?:\d{4}-\d{2}-\d{2}[ T])?(\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d+)?)?\s*$', 3) AS INTEGER), 0) AS ss
  FROM pos_lines p
),
timed AS (
  SELECT *, CASE WHEN hit AND hh <= 23 AND mi <= 59 AND ss <= 59 THEN hh * 3600 + mi * 60 + ss END AS time_s
  FROM parsed
),
staged AS (
  SELECT site_id, date, exported_at, quantity, rate, tax, discount, total,
         transaction_time AS raw_time,
         upper(regexp_replace(bill_number, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS bill_number,
         upper(regexp_replace(item_desc, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS item_desc,
         upper(regexp_replace(category, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS category,
         time_s,
         (transaction_time IS NOT NULL AND time_s IS NULL) AS time_parse_failed,
         CASE WHEN time_s IS NOT NULL THEN printf('%02d:%02d:%02d', time_s // 3600, (time_s % 3600) // 60, time_s % 60) END AS hms,
         CAST(dayofweek(date) AS INTEGER) AS day_of_week,
         CAST(time_s // 3600 AS INTEGER) AS hour
  FROM timed
),
cat_counts AS (
  SELECT item_desc AS item_name, category, COUNT(*) AS n FROM staged GROUP BY ALL
),
item_cats AS (
  SELECT item_name, category FROM (
    SELECT *, row_number() OVER (PARTITION BY item_name ORDER BY n DESC, category ASC NULLS LAST) AS rk
    FROM cat_counts) WHERE rk = 1
),
dim_items AS (
  SELECT printf('ITM%03d', row_number() OVER (ORDER BY c.item_name)) AS item_id, c.item_name, c.category,
         m.promotion_type, m.stock_multiplier
  FROM item_cats c LEFT JOIN menu_promotions m ON m.item_name = c.item_name
),
slot_counts AS (
  SELECT site_id, date, time_s - time_s % 1800 AS slot_s, COUNT(DISTINCT bill_number) AS bills
  FROM staged WHERE time_s IS NOT NULL AND (time_s >= 36000 OR time_s <= 3600)
  GROUP BY ALL
),
slot_demand AS (
  SELECT site_id, CAST(dayofweek(date) AS INTEGER) AS day_of_week,
         printf('%02d:%02d:%02d', slot_s // 3600, (slot_s % 3600) // 60, slot_s % 60) AS slot_start,
         CAST(ROUND(SUM(bills)::DECIMAL(38, 10) / COUNT(*), 1) AS DOUBLE) AS avg_bills,
         CAST(ROUND(quantile_cont(bills::DOUBLE, 0.75)::DECIMAL(38, 10), 1) AS DOUBLE) AS p75_bills
  FROM slot_counts GROUP BY ALL
),
slot_staff AS (
  SELECT *, CAST(GREATEST(1, CEIL(p75_bills / 4)) AS INTEGER) AS min_staff FROM slot_demand
),
weekly_usage AS (
  SELECT s.site_id, r.ingredient_id, year(s.date) AS yr, weekofyear(s.date) AS wk,
         SUM(CAST(s.quantity AS DECIMAL(38, 6)) * CAST(r.quantity_per_item AS DECIMAL(38, 6))
             * CAST(COALESCE(d.stock_multiplier, 1) AS DECIMAL(38, 6))) AS units
  FROM staged s JOIN dim_items d ON d.item_name = s.item_desc
  JOIN recipe_lines r ON r.item_id = d.item_id
  WHERE NOT s.time_parse_failed
  GROUP BY ALL
),
ingredient_demand AS (
  SELECT u.site_id, i.ingredient_id, i.ingredient_name, i.unit, i.shelf_life_days, i.purchase_unit_name,
         i.purchase_unit_size, i.purchase_unit_cost, i.supplier_id,
         CAST(ROUND(SUM(u.units)::DECIMAL(38, 10) / COUNT(*), 1) AS DOUBLE) AS avg_weekly_units,
         CAST(ROUND(CAST(quantile_cont(u.units::DOUBLE, 0.75) AS DECIMAL(38, 10)), 1) AS DOUBLE) AS p75_weekly_units,
         CAST(COUNT(*) AS BIGINT) AS weeks_observed
  FROM weekly_usage u JOIN ingredients i ON i.ingredient_id = u.ingredient_id
  GROUP BY ALL
),
latest_stock AS (
  SELECT site_id, ingredient_id, COALESCE(arg_max(current_stock, (counted_at, current_stock)), 0.0) AS current_stock
  FROM stock_counts GROUP BY ALL
),
site_capacity AS (
  SELECT site_id, ingredient_id, SUM(max_quantity) AS capacity FROM stock_capacity GROUP BY ALL
),
order_inputs AS (
  SELECT d.*, COALESCE(c.capacity, 1e9) AS capacity, COALESCE(k.current_stock, 0.0) AS k,
         CAST(CEIL(1.2 * d.p75_weekly_units) AS DOUBLE) AS required,
         CAST(FLOOR(d.shelf_life_days / 7 * d.p75_weekly_units) AS DOUBLE) AS shelf_max
  FROM ingredient_demand d
  LEFT JOIN site_capacity c USING (site_id, ingredient_id)
  LEFT JOIN latest_stock k USING (site_id, ingredient_id)
),
order_checked AS (
  SELECT *, CASE WHEN shelf_max < required - k THEN 'Shelf life'
                 WHEN capacity < required - k THEN 'Capacity'
                 WHEN k + packs * purchase_unit_size > LEAST(capacity, shelf_max) THEN 'No feasible pack count' END AS reason
  FROM (SELECT *, CAST(GREATEST(0, CEIL((required - k) / purchase_unit_size)) AS BIGINT) AS packs FROM order_inputs)
),
order_lines AS (
  SELECT site_id, ingredient_id, ingredient_name, supplier_id, unit, p75_weekly_units AS p75_weekly_demand,
         k AS current_stock, packs AS purchase_units, packs * purchase_unit_size AS total_qty_ordered,
         k + packs * purchase_unit_size AS stock_after_delivery, packs * purchase_unit_cost AS purchase_cost
  FROM order_checked WHERE reason IS NULL
),
horizon AS (
  SELECT CAST(DATE '2024-01-01' + CAST(d AS INTEGER) AS DATE) AS date, CAST(d AS INTEGER) AS day_index,
         CAST(dayofweek(DATE '2024-01-01' + CAST(d AS INTEGER)) AS INTEGER) AS day_of_week
  FROM range(14) t(d)
),
slots AS (
  SELECT CAST(p AS INTEGER) AS slot_pos, CAST((36000 + 1800 * p) % 86400 AS INTEGER) AS slot_s,
         printf('%02d:%02d:%02d', ((36000 + 1800 * p) % 86400) // 3600, (((36000 + 1800 * p) % 86400) % 3600) // 60, 0) AS slot_start
  FROM range(30) t(p)
),
avail_weekly AS (
  SELECT DISTINCT a.staff_id, m.site_id, a.day_of_week, s.slot_pos
  FROM staff_availability a JOIN staff_members m ON m.staff_id = a.staff_id
  JOIN slots s ON s.slot_start = trim(a.slot_start)
  WHERE a.available = 1
),
leave_days AS (
  SELECT DISTINCT staff_id, leave_date AS date FROM staff_leave
),
workable AS (
  SELECT w.site_id, w.staff_id, h.date, h.day_of_week, w.slot_pos
  FROM avail_weekly w JOIN horizon h ON h.day_of_week = w.day_of_week
  WHERE NOT EXISTS (SELECT 1 FROM leave_days l WHERE l.staff_id = w.staff_id AND l.date = h.date)
),
dated_demand AS (
  SELECT st.site_id, h.date, h.day_of_week, s.slot_pos, s.slot_start, CAST(COALESCE(d.min_staff, 0) AS INTEGER) AS required
  FROM (SELECT DISTINCT site_id FROM staff_members) st CROSS JOIN horizon h CROSS JOIN slots s
  LEFT JOIN slot_staff d ON d.site_id = st.site_id AND d.day_of_week = h.day_of_week AND d.slot_start = s.slot_start
),
normal_days AS (
  SELECT m.staff_id, h.date FROM staff_members m JOIN horizon h
    ON h.day_of_week IN (SELECT day_of_week FROM avail_weekly w WHERE w.staff_id = m.staff_id)
),
hour_limits AS (
  SELECT m.staff_id, m.site_id, COALESCE(m.hourly_rate, 0) AS rate, m.guaranteed_hours_per_fortnight + 16 AS cap_hours,
         CASE WHEN COALESCE(c.days, 0) > 0
              THEN CAST(ROUND_EVEN(CAST(m.guaranteed_hours_per_fortnight * (c.days - c.lost) / c.days AS DECIMAL(38, 10)), 1) AS DOUBLE)
              ELSE 0.0 END AS floor_hours
  FROM staff_members m LEFT JOIN (
    SELECT n.staff_id, COUNT(*) AS days, COUNT(l.staff_id) AS lost
    FROM normal_days n LEFT JOIN leave_days l ON l.staff_id = n.staff_id AND l.date = n.date GROUP BY n.staff_id
  ) c USING (staff_id)
),
rostered AS (
  SELECT DISTINCT m.site_id, s.staff_id, s.date, s.slot_pos
  FROM schedule s JOIN staff_members m ON m.staff_id = s.staff_id JOIN horizon h ON h.date = s.date
  WHERE s.slot_pos BETWEEN 0 AND 29
)
