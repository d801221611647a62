SELECT 'dim_items' AS mart, CAST(COUNT(*) AS BIGINT) AS row_count FROM dim_items
UNION ALL SELECT 'fact_transactions', CAST(COUNT(*) AS BIGINT) FROM pos_lines
UNION ALL SELECT 'ref_demand_by_slot', CAST(COUNT(*) AS BIGINT) FROM slot_demand
UNION ALL SELECT 'ref_ingredient_demand_weekly', CAST(COUNT(*) AS BIGINT) FROM ingredient_demand
