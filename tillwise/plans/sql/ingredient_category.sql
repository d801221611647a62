WITH c AS (
  SELECT r.ingredient_id, d.category, COUNT(*) AS n
  FROM recipe_lines r LEFT JOIN dim_items d ON d.item_id = r.item_id GROUP BY ALL
)
SELECT ingredient_id, COALESCE(category, 'MISC') AS category, CAST(n AS BIGINT) AS recipe_rows FROM (
  SELECT *, row_number() OVER (PARTITION BY ingredient_id ORDER BY n DESC, category NULLS LAST) AS rk FROM c) WHERE rk = 1
