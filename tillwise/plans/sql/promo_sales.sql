SELECT item_desc AS item_name, category, CAST(COUNT(*) AS BIGINT) AS lines, AVG(quantity) AS avg_quantity,
       CAST(SUM(CAST(rate AS DECIMAL(18, 4))) AS DOUBLE) / COUNT(rate) AS avg_rate,
       CAST(SUM(CAST(discount AS DECIMAL(18, 4))) AS DOUBLE) / COUNT(discount) AS avg_discount,
       CAST(SUM(CAST(total AS DECIMAL(18, 4))) AS DOUBLE) AS revenue
FROM staged
WHERE item_desc LIKE '%2+1%' OR item_desc LIKE '%3+2%' OR item_desc LIKE '%1+1%' OR item_desc LIKE '%BUNDLE%'
GROUP BY ALL
