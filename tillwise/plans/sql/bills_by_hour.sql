SELECT site_id, hour, CAST(COUNT(DISTINCT (bill_number, date)) AS BIGINT) AS bills FROM staged GROUP BY ALL
