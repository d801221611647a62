WITH b AS (
  SELECT site_id, bill_number, COALESCE(SUM(CAST(total AS DECIMAL(18, 4))), 0) AS v FROM staged GROUP BY ALL
), m AS (
  SELECT site_id, bill_number, v FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY v, bill_number) AS rk FROM b) WHERE rk = 1
)
SELECT s.site_id, s.bill_number, s.date, s.item_desc AS item_name, s.quantity, s.rate, s.total, CAST(m.v AS DOUBLE) AS bill_value
FROM staged s JOIN m USING (site_id, bill_number)
