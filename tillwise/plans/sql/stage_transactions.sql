SELECT site_id, bill_number, date, hms AS transaction_time, time_parse_failed, item_desc, category, quantity,
       CAST(rate AS DECIMAL(18, 4)) AS rate, CAST(tax AS DECIMAL(18, 4)) AS tax,
       CAST(discount AS DECIMAL(18, 4)) AS discount, CAST(total AS DECIMAL(18, 4)) AS total
FROM staged
