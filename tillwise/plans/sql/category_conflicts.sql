SELECT item_name, CAST(COUNT(*) AS BIGINT) AS n_categories, string_agg(category, ' / ' ORDER BY category) AS categories
FROM (SELECT DISTINCT item_desc AS item_name, category FROM staged WHERE category IS NOT NULL)
GROUP BY item_name HAVING COUNT(*) > 1
