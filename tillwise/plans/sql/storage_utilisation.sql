SELECT o.site_id, o.ingredient_id, o.stock_after_delivery, c.capacity,
       o.stock_after_delivery * 100 / c.capacity AS utilisation_pct,
       CASE WHEN o.stock_after_delivery * 100 / c.capacity > 100 THEN 'overflow'
            WHEN o.stock_after_delivery * 100 / c.capacity >= 85 THEN 'warning' ELSE 'ok' END AS band
FROM order_lines o JOIN site_capacity c USING (site_id, ingredient_id) WHERE c.capacity > 0
