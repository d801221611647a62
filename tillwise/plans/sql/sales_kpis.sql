SELECT site_id, CAST(COALESCE(SUM(CAST(total AS DECIMAL(18, 4))), 0) AS DOUBLE) AS revenue,
       CAST(COUNT(DISTINCT bill_number) AS BIGINT) AS bills,
       COALESCE(CAST(COALESCE(SUM(CAST(total AS DECIMAL(18, 4))), 0) AS DOUBLE) / NULLIF(COUNT(DISTINCT bill_number), 0), 0) AS revenue_per_bill,
       CAST(COUNT(DISTINCT date) AS BIGINT) AS active_days
FROM staged GROUP BY site_id
