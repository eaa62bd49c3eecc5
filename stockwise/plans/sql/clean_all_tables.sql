SELECT 'equipment_catalog' AS table_name, (SELECT count(*) FROM equipment_catalog)::BIGINT AS rows_in, (SELECT count(*) FROM E)::BIGINT AS rows_out
UNION ALL SELECT 'rental_locations', (SELECT count(*) FROM rental_locations)::BIGINT, (SELECT count(*) FROM L)::BIGINT
UNION ALL SELECT 'demand_weekly', (SELECT count(*) FROM demand_weekly)::BIGINT, (SELECT count(*) FROM F)::BIGINT
UNION ALL SELECT 'stock_snapshot', (SELECT count(*) FROM stock_snapshot)::BIGINT, (SELECT count(*) FROM S)::BIGINT
