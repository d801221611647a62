SELECT item_id, item_name, category, 'Missing BOM' AS status FROM dim_items d
WHERE NOT EXISTS (SELECT 1 FROM recipe_lines r WHERE r.item_id = d.item_id)
