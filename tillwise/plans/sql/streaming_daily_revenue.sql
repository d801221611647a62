SELECT site_id, date, CAST(SUM(CAST(total AS DECIMAL(18, 4))) AS DOUBLE) AS revenue,
       CAST(COUNT(DISTINCT bill_number) AS BIGINT) AS bills, CAST(COUNT(*) AS BIGINT) AS lines
FROM staged GROUP BY ALL
