WITH chosen AS (
  SELECT *, CAST(total AS DECIMAL(18, 4)) AS money, COALESCE(category, 'MISC') AS kind FROM staged
  WHERE date BETWEEN DATE '2024-07-01' AND DATE '2025-03-31' AND COALESCE(category, 'MISC') IN ('COFFEE', 'BAKERY')
), kpi AS (
  SELECT site_id, CAST(COALESCE(SUM(money), 0) AS DOUBLE) AS revenue, COUNT(DISTINCT bill_number) AS bills, COUNT(DISTINCT date) AS days
  FROM chosen GROUP BY site_id
), item AS (
  SELECT site_id, item_desc, COALESCE(SUM(money), 0) AS rev,
         row_number() OVER (PARTITION BY site_id ORDER BY COALESCE(SUM(money), 0) DESC, item_desc) AS rank
  FROM chosen GROUP BY site_id, item_desc
)
SELECT site_id, 'kpi' AS figure, 'revenue' AS label, revenue AS value FROM kpi
UNION ALL SELECT site_id, 'kpi', 'bills', bills FROM kpi
UNION ALL SELECT site_id, 'kpi', 'revenue_per_bill', revenue / bills FROM kpi
UNION ALL SELECT site_id, 'kpi', 'active_days', days FROM kpi
UNION ALL SELECT site_id, 'category', kind, CAST(COALESCE(SUM(money), 0) AS DOUBLE) FROM chosen GROUP BY site_id, kind
UNION ALL SELECT site_id, 'item', item_desc, CAST(rev AS DOUBLE) FROM item WHERE rank <= 15
UNION ALL SELECT site_id, 'daily revenue', CAST(date AS VARCHAR), CAST(COALESCE(SUM(money), 0) AS DOUBLE) FROM chosen GROUP BY site_id, date
UNION ALL SELECT site_id, 'daily bills', CAST(date AS VARCHAR), COUNT(DISTINCT bill_number) FROM chosen GROUP BY site_id, date
UNION ALL SELECT site_id, 'heatmap', printf('%d h%02d', day_of_week, hour), COUNT(DISTINCT bill_number)
FROM chosen WHERE hour >= 10 OR hour <= 1 GROUP BY site_id, day_of_week, hour
UNION ALL SELECT c.site_id, 'hourly', printf('%02d', c.hour), COUNT(DISTINCT (c.bill_number, c.date)) / any_value(k.days)
FROM chosen c JOIN kpi k USING (site_id) WHERE c.hour IS NOT NULL GROUP BY c.site_id, c.hour
