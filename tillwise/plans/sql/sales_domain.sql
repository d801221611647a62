SELECT site_id, MIN(date) AS first_date, MAX(date) AS last_date,
       list_sort(list_distinct(list(COALESCE(category, 'MISC')))) AS categories,
       CAST(COUNT(*) AS BIGINT) AS lines, CAST(COUNT(DISTINCT bill_number) AS BIGINT) AS bills
FROM staged GROUP BY site_id
