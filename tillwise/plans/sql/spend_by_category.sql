WITH c AS (
  SELECT r.ingredient_id, d.category, COUNT(*) AS n
  FROM recipe_lines r LEFT JOIN dim_items d ON d.item_id = r.item_id GROUP BY ALL
), ic AS (
  SELECT ingredient_id, COALESCE(category, 'MISC') AS category FROM (
    SELECT *, row_number() OVER (PARTITION BY ingredient_id ORDER BY n DESC, category NULLS LAST) AS rk FROM c) WHERE rk = 1
)
SELECT o.site_id, COALESCE(ic.category, 'MISC') AS category, CAST(SUM(CAST(o.purchase_cost AS DECIMAL(20, 4))) AS DOUBLE) AS cost
FROM order_lines o LEFT JOIN ic USING (ingredient_id) GROUP BY ALL
