WITH s AS (
  SELECT o.site_id, COALESCE(s.supplier_name, o.supplier_id, 'UNKNOWN') AS supplier_name,
         CAST(SUM(CAST(o.purchase_cost AS DECIMAL(20, 4))) AS DOUBLE) AS cost
  FROM order_lines o LEFT JOIN stock_suppliers s ON s.supplier_id = o.supplier_id GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY cost DESC, supplier_name) AS rk,
         SUM(CAST(cost AS DECIMAL(30, 4))) OVER (PARTITION BY site_id) AS total FROM s
)
SELECT site_id, supplier_name, cost, COALESCE(cost * 100 / NULLIF(CAST(total AS DOUBLE), 0), 0) AS share_pct FROM r WHERE rk = 1
