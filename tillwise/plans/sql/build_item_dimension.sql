SELECT item_id, item_name, category, promotion_type, stock_multiplier FROM dim_items
