SELECT printf('TXN%06d', row_number() OVER (
         ORDER BY date, site_id, bill_number, transaction_time NULLS LAST, item_id NULLS LAST, time_parse_failed,
                  quantity, rate NULLS LAST, tax NULLS LAST, discount NULLS LAST, total NULLS LAST)) AS transaction_id,
       site_id, bill_number, date, transaction_time, time_parse_failed, item_id, quantity, rate, tax, discount, total
FROM (
  SELECT s.site_id, s.bill_number, s.date, s.hms AS transaction_time, s.time_parse_failed, d.item_id, s.quantity,
         CAST(s.rate AS DECIMAL(18, 4)) AS rate, CAST(s.tax AS DECIMAL(18, 4)) AS tax,
         CAST(s.discount AS DECIMAL(18, 4)) AS discount, CAST(s.total AS DECIMAL(18, 4)) AS total
  FROM staged s LEFT JOIN dim_items d ON d.item_name = s.item_desc)
