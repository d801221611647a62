SELECT COALESCE(category, 'MISC') AS category, CAST(COUNT(*) AS BIGINT) AS lines, CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(SUM(CAST(total AS DECIMAL(18, 4))) AS DOUBLE) AS revenue,
       CAST(SUM(CAST(total AS DECIMAL(18, 4))) AS DOUBLE) / COUNT(total) AS avg_line_value
FROM staged GROUP BY ALL
