SELECT site_id, bill_number, CAST(COALESCE(SUM(CAST(total AS DECIMAL(18, 4))), 0) AS DOUBLE) AS value,
       CAST(COUNT(DISTINCT item_desc) AS BIGINT) AS distinct_items, CAST(COUNT(*) AS BIGINT) AS lines
FROM staged GROUP BY ALL
