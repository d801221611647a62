SELECT site_id, ingredient_id, SUM(max_quantity) AS max_quantity, string_agg(DISTINCT location, ', ' ORDER BY location) AS locations
FROM stock_capacity GROUP BY ALL
