WITH cat AS (
  SELECT site_id, COALESCE(category, 'MISC') AS category, COALESCE(SUM(CAST(total AS DECIMAL(18, 4))), 0) AS rev
  FROM staged GROUP BY ALL
), tot AS (SELECT site_id, SUM(rev) AS site_rev FROM cat GROUP BY site_id),
topcat AS (
  SELECT site_id, category, rev FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY rev DESC, category) AS rk FROM cat) WHERE rk = 1
), visits AS (SELECT DISTINCT site_id, bill_number, day_of_week, hour FROM staged WHERE time_s IS NOT NULL),
ph AS (
  SELECT site_id, hour FROM (SELECT site_id, hour, row_number() OVER (PARTITION BY site_id ORDER BY COUNT(*) DESC, hour) AS rk
                             FROM visits GROUP BY site_id, hour) WHERE rk = 1
), bd AS (
  SELECT site_id, day_of_week FROM (SELECT site_id, day_of_week,
         row_number() OVER (PARTITION BY site_id ORDER BY COUNT(*) DESC, day_of_week) AS rk
         FROM visits GROUP BY site_id, day_of_week) WHERE rk = 1
), it AS (
  SELECT site_id, item_desc AS item_name, COALESCE(SUM(CAST(total AS DECIMAL(18, 4))), 0) AS rev FROM staged GROUP BY ALL
), top2 AS (
  SELECT site_id, string_agg(item_name, ', ' ORDER BY rk) AS top_items, SUM(rev) AS top_rev FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY rev DESC, item_name) AS rk FROM it) WHERE rk <= 2
  GROUP BY site_id
)
SELECT t.site_id, tc.category AS top_category,
       CAST(tc.rev * 100 AS DOUBLE) / NULLIF(CAST(t.site_rev AS DOUBLE), 0) AS top_category_share_pct,
       CAST(ph.hour AS INTEGER) AS peak_hour, CAST(bd.day_of_week AS INTEGER) AS busiest_day_of_week,
       top2.top_items, CAST(top2.top_rev * 100 AS DOUBLE) / NULLIF(CAST(t.site_rev AS DOUBLE), 0) AS top_items_share_pct
FROM tot t JOIN topcat tc USING (site_id) LEFT JOIN ph USING (site_id) LEFT JOIN bd USING (site_id)
LEFT JOIN top2 USING (site_id)
