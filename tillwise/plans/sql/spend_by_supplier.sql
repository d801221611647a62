SELECT o.site_id, COALESCE(s.supplier_name, o.supplier_id, 'UNKNOWN') AS supplier_name,
       CAST(SUM(CAST(o.purchase_cost AS DECIMAL(20, 4))) AS DOUBLE) AS cost
FROM order_lines o LEFT JOIN stock_suppliers s ON s.supplier_id = o.supplier_id GROUP BY ALL
