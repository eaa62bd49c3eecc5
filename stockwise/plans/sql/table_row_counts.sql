SELECT 'equipment_catalog' AS table_name, count(*)::BIGINT AS row_count FROM equipment_catalog
UNION ALL
SELECT 'rental_locations' AS table_name, count(*)::BIGINT AS row_count FROM rental_locations
UNION ALL
SELECT 'production_calendar' AS table_name, count(*)::BIGINT AS row_count FROM production_calendar
UNION ALL
SELECT 'demand_weekly' AS table_name, count(*)::BIGINT AS row_count FROM demand_weekly
UNION ALL
SELECT 'rental_requests' AS table_name, count(*)::BIGINT AS row_count FROM rental_requests
UNION ALL
SELECT 'stock_snapshot' AS table_name, count(*)::BIGINT AS row_count FROM stock_snapshot
