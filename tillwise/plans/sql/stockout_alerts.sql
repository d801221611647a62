WITH stock AS (
  SELECT d.*, COALESCE(k.current_stock, 0.0) AS current_stock
  FROM ingredient_demand d LEFT JOIN latest_stock k USING (site_id, ingredient_id)
  WHERE d.avg_weekly_units > 0
)
SELECT k.site_id, k.ingredient_id, k.ingredient_name, s.supplier_name, k.current_stock, k.avg_weekly_units,
       7 * k.current_stock / k.avg_weekly_units AS days_left, s.lead_time_days
FROM stock k JOIN stock_suppliers s ON s.supplier_id = k.supplier_id
WHERE 7 * k.current_stock / k.avg_weekly_units < s.lead_time_days
