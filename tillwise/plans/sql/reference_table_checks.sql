SELECT 'ingredients' AS table_name, (SELECT COUNT(*) FROM ingredients) AS rows,
       (SELECT COUNT(*) FROM ingredients) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM ingredients)) AS repeated_rows,
       (SELECT COUNT(*) FROM ingredients WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT supplier_id FROM stock_suppliers)) AS orphan_rows,
       0 AS off_grid_rows
UNION ALL SELECT 'stock_suppliers', (SELECT COUNT(*) FROM stock_suppliers),
       (SELECT COUNT(*) FROM stock_suppliers) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM stock_suppliers)), 0, 0
UNION ALL SELECT 'recipe_lines', (SELECT COUNT(*) FROM recipe_lines),
       (SELECT COUNT(*) FROM recipe_lines) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM recipe_lines)),
       (SELECT COUNT(*) FROM recipe_lines WHERE ingredient_id NOT IN (SELECT ingredient_id FROM ingredients)), 0
UNION ALL SELECT 'menu_promotions', (SELECT COUNT(*) FROM menu_promotions),
       (SELECT COUNT(*) FROM menu_promotions) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM menu_promotions)), 0, 0
UNION ALL SELECT 'staff_members', (SELECT COUNT(*) FROM staff_members),
       (SELECT COUNT(*) FROM staff_members) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM staff_members)), 0, 0
UNION ALL SELECT 'staff_availability', (SELECT COUNT(*) FROM staff_availability),
       (SELECT COUNT(*) FROM staff_availability) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM staff_availability)),
       (SELECT COUNT(*) FROM staff_availability WHERE staff_id NOT IN (SELECT staff_id FROM staff_members)),
       (SELECT COUNT(*) FROM staff_availability WHERE trim(slot_start) NOT IN (SELECT slot_start FROM slots))
UNION ALL SELECT 'staff_leave', (SELECT COUNT(*) FROM staff_leave),
       (SELECT COUNT(*) FROM staff_leave) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM staff_leave)),
       (SELECT COUNT(*) FROM staff_leave WHERE staff_id NOT IN (SELECT staff_id FROM staff_members)), 0
UNION ALL SELECT 'stock_capacity', (SELECT COUNT(*) FROM stock_capacity),
       (SELECT COUNT(*) FROM stock_capacity) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM stock_capacity)),
       (SELECT COUNT(*) FROM stock_capacity WHERE ingredient_id NOT IN (SELECT ingredient_id FROM ingredients)), 0
