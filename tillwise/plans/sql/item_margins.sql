WITH costs AS (
  SELECT r.item_id, SUM(r.quantity_per_item * i.purchase_unit_cost / i.purchase_unit_size) AS cost
  FROM recipe_lines r JOIN ingredients i ON i.ingredient_id = r.ingredient_id
  WHERE i.purchase_unit_size > 0 GROUP BY r.item_id
), sold AS (
  SELECT item_desc, CAST(SUM(quantity) AS BIGINT) AS units,
         CAST(SUM(CAST(quantity * CAST(rate AS DECIMAL(18, 4)) - COALESCE(CAST(discount AS DECIMAL(18, 4)), 0) AS DECIMAL(38, 6))) AS DOUBLE) AS net_sales
  FROM staged GROUP BY item_desc
), priced AS (
  SELECT d.item_id, d.item_name, s.units, s.net_sales, c.cost * COALESCE(d.stock_multiplier, 1) AS unit_cost
  FROM dim_items d JOIN costs c ON c.item_id = d.item_id JOIN sold s ON s.item_desc = d.item_name
)
SELECT *, net_sales - units * unit_cost AS margin,
       CASE WHEN net_sales <> 0 THEN 100 * (net_sales - units * unit_cost) / net_sales END AS margin_pct
FROM priced
