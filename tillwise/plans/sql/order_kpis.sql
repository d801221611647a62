SELECT site_id,
       CAST(COALESCE(SUM(CAST(purchase_cost AS DECIMAL(20, 4))) FILTER (WHERE reason IS NULL), 0) AS DOUBLE) AS total_cost,
       CAST(COUNT(*) FILTER (WHERE reason IS NULL AND packs > 0) AS BIGINT) AS order_lines,
       CAST(COUNT(DISTINCT supplier_id) FILTER (WHERE reason IS NULL AND packs > 0) AS BIGINT) AS suppliers,
       CAST(COUNT(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS excluded,
       CAST(COUNT(*) AS BIGINT) AS tracked
FROM (SELECT *, packs * purchase_unit_cost AS purchase_cost FROM order_checked) GROUP BY site_id
