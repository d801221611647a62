SELECT site_id, CAST(date_trunc('month', date) AS DATE) AS month, strftime(date_trunc('month', date), '%b %Y') AS label,
       CAST(COUNT(DISTINCT bill_number) AS BIGINT) AS bills, CAST(COALESCE(SUM(CAST(total AS DECIMAL(18, 4))), 0) AS DOUBLE) AS revenue
FROM staged GROUP BY ALL
