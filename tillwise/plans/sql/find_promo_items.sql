SELECT DISTINCT item_desc AS item_name, category FROM staged
WHERE item_desc LIKE '%2+1%' OR item_desc LIKE '%3+2%'
