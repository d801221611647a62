WITH b AS (
  SELECT site_id, bill_number, COALESCE(SUM(CAST(total AS DECIMAL(18, 4))), 0) AS value, COUNT(DISTINCT item_desc) AS items
  FROM staged GROUP BY ALL
)
SELECT site_id, CAST(COUNT(*) AS BIGINT) AS bills,
       CAST(ROUND(SUM(items)::DECIMAL(38, 10) / COUNT(*), 2) AS DOUBLE) AS avg_items,
       CAST(ROUND(MIN(value), 2) AS DOUBLE) AS min_value,
       CAST(ROUND(SUM(value)::DECIMAL(38, 10) / COUNT(*), 2) AS DOUBLE) AS avg_value,
       CAST(ROUND(MAX(value), 2) AS DOUBLE) AS max_value
FROM b GROUP BY site_id
