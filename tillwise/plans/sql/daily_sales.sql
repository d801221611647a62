SELECT site_id, date, CAST(COALESCE(SUM(CAST(total AS DECIMAL(18, 4))), 0) AS DOUBLE) AS revenue,
       CAST(COUNT(DISTINCT bill_number) AS BIGINT) AS bills
FROM staged GROUP BY ALL
