WITH c AS (
  SELECT site_id, COALESCE(category, 'MISC') AS category, COALESCE(SUM(CAST(total AS DECIMAL(18, 4))), 0) AS rev
  FROM staged GROUP BY ALL
)
SELECT site_id, category, CAST(rev AS DOUBLE) AS revenue,
       CAST(rev * 100 AS DOUBLE) / NULLIF(CAST(SUM(rev) OVER (PARTITION BY site_id) AS DOUBLE), 0) AS share_pct
FROM c
