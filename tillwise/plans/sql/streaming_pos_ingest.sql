SELECT site_id, date, bill_number, item_desc, raw_time AS transaction_time, quantity, rate, tax, discount, total, category, exported_at
FROM staged
