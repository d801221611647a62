WITH marks AS (
  SELECT site_id, MAX(date) AS max_date FROM staged WHERE exported_at <= TIMESTAMP '2025-01-01 00:00:00' GROUP BY site_id
)
SELECT s.site_id, s.date, s.bill_number, s.item_desc, s.raw_time AS transaction_time, s.quantity,
       CAST(s.rate AS DECIMAL(18, 4)) AS rate, CAST(s.tax AS DECIMAL(18, 4)) AS tax,
       CAST(s.discount AS DECIMAL(18, 4)) AS discount, CAST(s.total AS DECIMAL(18, 4)) AS total, s.category
FROM staged s LEFT JOIN marks m USING (site_id)
WHERE s.exported_at > TIMESTAMP '2025-01-01 00:00:00' AND (m.max_date IS NULL OR s.date > m.max_date)
