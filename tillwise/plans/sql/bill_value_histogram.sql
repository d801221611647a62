WITH b AS (
  SELECT site_id, bill_number, CAST(COALESCE(SUM(CAST(total AS DECIMAL(18, 4))), 0) AS DOUBLE) AS value
  FROM staged GROUP BY ALL
), r AS (SELECT site_id, MIN(value) AS lo, MAX(value) AS hi FROM b GROUP BY site_id),
binned AS (
  SELECT b.site_id, r.lo, (r.hi - r.lo) / 50 AS width,
         CASE WHEN r.hi = r.lo THEN 1 ELSE LEAST(50, CAST(FLOOR((b.value - r.lo) / ((r.hi - r.lo) / 50)) AS INTEGER) + 1) END AS bin
  FROM b JOIN r USING (site_id)
)
SELECT site_id, CAST(bin AS INTEGER) AS bin, lo + (bin - 1) * width AS bin_start, CAST(COUNT(*) AS BIGINT) AS bills
FROM binned GROUP BY site_id, bin, lo, width
