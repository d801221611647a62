SELECT site_id, date, bill_number, item_desc, transaction_time, quantity, rate, tax, discount, total, category,
       exported_at, reason
FROM (
  SELECT t.*, CASE WHEN t.transaction_time IS NOT NULL AND t.time_s IS NULL THEN 'failed time'
                   WHEN t.total IS NULL THEN 'missing total'
                   WHEN COALESCE(regexp_replace(t.item_desc, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '') = '' THEN 'blank item' END AS reason
  FROM timed t)
WHERE reason IS NOT NULL
