SELECT CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(DISTINCT (site_id, bill_number)) AS BIGINT) AS bills,
       CAST(COUNT(DISTINCT item_desc) AS BIGINT) AS items,
       MIN(date) AS first_date, MAX(date) AS last_date,
       CAST(ROUND(SUM(CAST(total AS DECIMAL(18, 4))), 2) AS DOUBLE) AS revenue,
       CAST(ROUND(SUM(CAST(total AS DECIMAL(18, 4)))::DECIMAL(38, 10) / COUNT(total), 2) AS DOUBLE) AS mean_line_value
FROM staged
