WITH on_bill AS (
  SELECT DISTINCT site_id, bill_number, item_desc AS item FROM staged WHERE quantity > 0
), single AS (
  SELECT item, COUNT(*) AS n FROM on_bill GROUP BY item
), pairs AS (
  SELECT a.item AS item_a, b.item AS item_b, COUNT(*) AS n
  FROM on_bill a JOIN on_bill b ON a.site_id = b.site_id AND a.bill_number = b.bill_number AND a.item < b.item
  GROUP BY ALL
)
SELECT p.item_a, p.item_b, p.n AS bills_together, a.n AS bills_a, b.n AS bills_b,
       CAST(p.n AS DOUBLE) * (SELECT COUNT(*) FROM (SELECT DISTINCT site_id, bill_number FROM on_bill)) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs p JOIN single a ON a.item = p.item_a JOIN single b ON b.item = p.item_b
