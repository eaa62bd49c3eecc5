SELECT e.equipment_category, l.location_name, sum(f.units_requested)::BIGINT AS total_demand
FROM F f JOIN E e USING (sku_id) JOIN L l USING (location_id) GROUP BY ALL
ORDER BY total_demand DESC, equipment_category, location_name LIMIT 5
