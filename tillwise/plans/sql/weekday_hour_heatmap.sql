WITH cells AS (
  SELECT site_id, day_of_week, hour, COUNT(DISTINCT bill_number) AS bills
  FROM staged WHERE time_s IS NOT NULL GROUP BY ALL
), spine AS (
  SELECT s.site_id, CAST(d AS INTEGER) AS day_of_week FROM (SELECT DISTINCT site_id FROM staged) s, range(7) t(d)
)
SELECT sp.site_id, sp.day_of_week,
  CAST(MAX(bills) FILTER (WHERE hour = 10) AS BIGINT) AS h10, CAST(MAX(bills) FILTER (WHERE hour = 11) AS BIGINT) AS h11,
  CAST(MAX(bills) FILTER (WHERE hour = 12) AS BIGINT) AS h12, CAST(MAX(bills) FILTER (WHERE hour = 13) AS BIGINT) AS h13,
  CAST(MAX(bills) FILTER (WHERE hour = 14) AS BIGINT) AS h14, CAST(MAX(bills) FILTER (WHERE hour = 15) AS BIGINT) AS h15,
  CAST(MAX(bills) FILTER (WHERE hour = 16) AS BIGINT) AS h16, CAST(MAX(bills) FILTER (WHERE hour = 17) AS BIGINT) AS h17,
  CAST(MAX(bills) FILTER (WHERE hour = 18) AS BIGINT) AS h18, CAST(MAX(bills) FILTER (WHERE hour = 19) AS BIGINT) AS h19,
  CAST(MAX(bills) FILTER (WHERE hour = 20) AS BIGINT) AS h20, CAST(MAX(bills) FILTER (WHERE hour = 21) AS BIGINT) AS h21,
  CAST(MAX(bills) FILTER (WHERE hour = 22) AS BIGINT) AS h22, CAST(MAX(bills) FILTER (WHERE hour = 23) AS BIGINT) AS h23,
  CAST(MAX(bills) FILTER (WHERE hour = 0) AS BIGINT) AS h00, CAST(MAX(bills) FILTER (WHERE hour = 1) AS BIGINT) AS h01
FROM spine sp LEFT JOIN cells c ON c.site_id = sp.site_id AND c.day_of_week = sp.day_of_week
GROUP BY sp.site_id, sp.day_of_week
