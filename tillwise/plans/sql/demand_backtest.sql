WITH planned AS (
  SELECT site_id, CAST(dayofweek(date) AS INTEGER) AS dow, slot_s,
         CAST(GREATEST(1, CEIL(CAST(ROUND(quantile_cont(bills::DOUBLE, 0.75)::DECIMAL(38, 10), 1) AS DOUBLE) / 4)) AS INTEGER) AS people
  FROM slot_counts WHERE date < DATE '2025-01-01' GROUP BY ALL
), tested AS (
  SELECT c.site_id, CAST(CEIL(c.bills / 4) AS INTEGER) - COALESCE(p.people, 0) AS miss
  FROM slot_counts c LEFT JOIN planned p
    ON p.site_id = c.site_id AND p.dow = dayofweek(c.date) AND p.slot_s = c.slot_s
  WHERE c.date >= DATE '2025-01-01'
)
SELECT site_id, COUNT(*) AS tested_slots, COUNT(*) FILTER (miss > 0) AS short_slots,
       COUNT(*) FILTER (miss < 0) AS spare_slots, CAST(SUM(GREATEST(miss, 0)) AS BIGINT) AS people_short,
       100.0 * COUNT(*) FILTER (miss > 0) / COUNT(*) AS short_pct
FROM tested GROUP BY site_id
