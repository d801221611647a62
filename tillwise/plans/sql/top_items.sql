WITH t AS (
  SELECT site_id, item_desc AS item_name, COALESCE(SUM(CAST(total AS DECIMAL(18, 4))), 0) AS rev, SUM(quantity) AS units
  FROM staged GROUP BY ALL
), c AS (
  SELECT site_id, item_name, category FROM (
    SELECT site_id, item_desc AS item_name, category,
           row_number() OVER (PARTITION BY site_id, item_desc ORDER BY COUNT(*) DESC, category NULLS LAST) AS rk
    FROM staged GROUP BY site_id, item_desc, category) WHERE rk = 1
), r AS (
  SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY rev DESC, item_name) AS rank FROM t
)
SELECT r.site_id, CAST(r.rank AS INTEGER) AS rank, r.item_name, COALESCE(c.category, 'MISC') AS category,
       CAST(r.rev AS DOUBLE) AS revenue, CAST(r.units AS BIGINT) AS units
FROM r LEFT JOIN c USING (site_id, item_name) WHERE r.rank <= 20
