SELECT 'equipment_catalog' AS table_name, 'sku_id' AS column_name, count(DISTINCT sku_id)::BIGINT AS distinct_values FROM equipment_catalog
UNION ALL
SELECT 'equipment_catalog' AS table_name, 'equipment_category' AS column_name, count(DISTINCT equipment_category)::BIGINT AS distinct_values FROM equipment_catalog
UNION ALL
SELECT 'rental_locations' AS table_name, 'location_id' AS column_name, count(DISTINCT location_id)::BIGINT AS distinct_values FROM rental_locations
UNION ALL
SELECT 'demand_weekly' AS table_name, 'sku_id' AS column_name, count(DISTINCT sku_id)::BIGINT AS distinct_values FROM demand_weekly
UNION ALL
SELECT 'demand_weekly' AS table_name, 'location_id' AS column_name, count(DISTINCT location_id)::BIGINT AS distinct_values FROM demand_weekly
UNION ALL
SELECT 'stock_snapshot' AS table_name, 'sku_id' AS column_name, count(DISTINCT sku_id)::BIGINT AS distinct_values FROM stock_snapshot
UNION ALL
SELECT 'stock_snapshot' AS table_name, 'location_id' AS column_name, count(DISTINCT location_id)::BIGINT AS distinct_values FROM stock_snapshot
