WITH RECURSIVE revenue AS (
  SELECT s.site_id, r.ingredient_id, COALESCE(SUM(CAST(s.total AS DECIMAL(18, 4))), 0) AS revenue
  FROM staged s JOIN dim_items d ON d.item_name = s.item_desc
  JOIN (SELECT DISTINCT item_id, ingredient_id FROM recipe_lines) r ON r.item_id = d.item_id GROUP BY ALL
),
ranked AS (
  SELECT o.site_id, o.ingredient_id, v.revenue, o.purchase_units, CAST(i.purchase_unit_cost AS DECIMAL(18, 4)) AS cost,
         row_number() OVER (PARTITION BY o.site_id ORDER BY v.revenue DESC, o.ingredient_id) AS place
  FROM order_lines o JOIN ingredients i USING (ingredient_id) JOIN revenue v USING (site_id, ingredient_id)
),
funded AS (
  SELECT site_id, CAST(0 AS BIGINT) AS place, CAST(0 AS BIGINT) AS units,
         CAST(SUM(purchase_units * cost) / 2 AS DECIMAL(30, 4)) AS money
  FROM ranked GROUP BY site_id
  UNION ALL
  SELECT site_id, place, units, CAST(money - units * cost AS DECIMAL(30, 4)) FROM (
    SELECT r.site_id, r.place, f.money, r.cost,
           CASE WHEN r.cost > 0 THEN LEAST(r.purchase_units, CAST(FLOOR(f.money / r.cost) AS BIGINT)) ELSE r.purchase_units END AS units
    FROM funded f JOIN ranked r ON r.site_id = f.site_id AND r.place = f.place + 1)
)
SELECT site_id, ingredient_id, CAST(revenue AS DOUBLE) AS revenue, purchase_units, units AS funded_units,
       CAST(units * cost AS DOUBLE) AS funded_cost
FROM ranked JOIN funded USING (site_id, place)
