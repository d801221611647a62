WITH flagged AS (
  SELECT p.site_id, p.date, p.exported_at,
         (SELECT MAX(q.date) FROM pos_lines q WHERE q.site_id = p.site_id AND q.exported_at < p.exported_at) AS prior
  FROM pos_lines p
)
SELECT site_id, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE date <= prior) AS BIGINT) AS skipped,
       CAST(MAX(CAST(exported_at AS DATE) - date) FILTER (WHERE date <= prior) AS INTEGER) AS latest_skip_lag_days
FROM flagged GROUP BY site_id
