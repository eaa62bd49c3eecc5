SELECT 'category' AS dimension, e.equipment_category AS value, sum(f.units_requested)::BIGINT AS total_demand
FROM F f JOIN E e USING (sku_id) GROUP BY ALL
UNION ALL
SELECT 'location', f.location_id, sum(f.units_requested)::BIGINT FROM F f JOIN E e USING (sku_id) GROUP BY ALL
