SELECT o.site_id, o.ingredient_id, o.ingredient_name, o.supplier_id, s.supplier_name, s.lead_time_days,
       CAST(DATE '2025-07-07' - s.lead_time_days AS DATE) AS latest_order_date, o.unit, o.p75_weekly_demand,
       o.current_stock, o.purchase_units, o.total_qty_ordered, o.stock_after_delivery, o.purchase_cost
FROM order_lines o LEFT JOIN stock_suppliers s ON s.supplier_id = o.supplier_id
