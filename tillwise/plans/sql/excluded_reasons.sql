SELECT site_id, ingredient_id, ingredient_name, reason FROM order_checked WHERE reason IS NOT NULL
