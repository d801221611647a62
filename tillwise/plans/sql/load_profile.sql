SELECT site_id, CAST(COUNT(*) AS BIGINT) AS rows, MIN(date) AS first_date, MAX(date) AS last_date,
       CAST(COUNT(*) FILTER (WHERE transaction_time IS NULL) AS BIGINT) AS null_transaction_time,
       CAST(COUNT(*) FILTER (WHERE tax IS NULL) AS BIGINT) AS null_tax,
       CAST(COUNT(*) FILTER (WHERE discount IS NULL) AS BIGINT) AS null_discount,
       CAST(COUNT(*) FILTER (WHERE total IS NULL) AS BIGINT) AS null_total,
       CAST(COUNT(*) FILTER (WHERE category IS NULL) AS BIGINT) AS null_category
FROM pos_lines GROUP BY site_id
