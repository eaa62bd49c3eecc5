SELECT 'equipment_catalog' AS table_name,
       ((SELECT count(*) FROM equipment_catalog) - (SELECT count(*) FROM (SELECT DISTINCT * FROM equipment_catalog)))::BIGINT AS duplicate_rows,
       ((SELECT count(*) FROM equipment_catalog) - (SELECT count(*) FROM (SELECT DISTINCT sku_id FROM equipment_catalog)))::BIGINT AS duplicate_keys
UNION ALL
SELECT 'rental_locations' AS table_name,
       ((SELECT count(*) FROM rental_locations) - (SELECT count(*) FROM (SELECT DISTINCT * FROM rental_locations)))::BIGINT AS duplicate_rows,
       ((SELECT count(*) FROM rental_locations) - (SELECT count(*) FROM (SELECT DISTINCT location_id FROM rental_locations)))::BIGINT AS duplicate_keys
UNION ALL
SELECT 'production_calendar' AS table_name,
       ((SELECT count(*) FROM production_calendar) - (SELECT count(*) FROM (SELECT DISTINCT * FROM production_calendar)))::BIGINT AS duplicate_rows,
       ((SELECT count(*) FROM production_calendar) - (SELECT count(*) FROM (SELECT DISTINCT location_id, week_start_date FROM production_calendar)))::BIGINT AS duplicate_keys
UNION ALL
SELECT 'demand_weekly' AS table_name,
       ((SELECT count(*) FROM demand_weekly) - (SELECT count(*) FROM (SELECT DISTINCT * FROM demand_weekly)))::BIGINT AS duplicate_rows,
       ((SELECT count(*) FROM demand_weekly) - (SELECT count(*) FROM (SELECT DISTINCT sku_id, location_id, week_start_date FROM demand_weekly)))::BIGINT AS duplicate_keys
UNION ALL
SELECT 'rental_requests' AS table_name,
       ((SELECT count(*) FROM rental_requests) - (SELECT count(*) FROM (SELECT DISTINCT * FROM rental_requests)))::BIGINT AS duplicate_rows,
       ((SELECT count(*) FROM rental_requests) - (SELECT count(*) FROM (SELECT DISTINCT request_id FROM rental_requests)))::BIGINT AS duplicate_keys
UNION ALL
SELECT 'stock_snapshot' AS table_name,
       ((SELECT count(*) FROM stock_snapshot) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stock_snapshot)))::BIGINT AS duplicate_rows,
       ((SELECT count(*) FROM stock_snapshot) - (SELECT count(*) FROM (SELECT DISTINCT sku_id, location_id FROM stock_snapshot)))::BIGINT AS duplicate_keys
