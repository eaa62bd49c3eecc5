SELECT table_name, column_name, null_count FROM (
    SELECT 'equipment_catalog' AS table_name, 'sku_id' AS column_name, count_if(sku_id IS NULL)::BIGINT AS null_count FROM equipment_catalog
UNION ALL
    SELECT 'equipment_catalog' AS table_name, 'equipment_name' AS column_name, count_if(equipment_name IS NULL)::BIGINT AS null_count FROM equipment_catalog
UNION ALL
    SELECT 'equipment_catalog' AS table_name, 'equipment_category' AS column_name, count_if(equipment_category IS NULL)::BIGINT AS null_count FROM equipment_catalog
UNION ALL
    SELECT 'equipment_catalog' AS table_name, 'unit_cost' AS column_name, count_if(unit_cost IS NULL)::BIGINT AS null_count FROM equipment_catalog
UNION ALL
    SELECT 'equipment_catalog' AS table_name, 'supplier' AS column_name, count_if(supplier IS NULL)::BIGINT AS null_count FROM equipment_catalog
UNION ALL
    SELECT 'equipment_catalog' AS table_name, 'lead_time_days' AS column_name, count_if(lead_time_days IS NULL)::BIGINT AS null_count FROM equipment_catalog
UNION ALL
    SELECT 'equipment_catalog' AS table_name, 'popularity_factor' AS column_name, count_if(popularity_factor IS NULL)::BIGINT AS null_count FROM equipment_catalog
UNION ALL
    SELECT 'equipment_catalog' AS table_name, 'line_no' AS column_name, count_if(line_no IS NULL)::BIGINT AS null_count FROM equipment_catalog
UNION ALL
    SELECT 'rental_locations' AS table_name, 'location_id' AS column_name, count_if(location_id IS NULL)::BIGINT AS null_count FROM rental_locations
UNION ALL
    SELECT 'rental_locations' AS table_name, 'location_name' AS column_name, count_if(location_name IS NULL)::BIGINT AS null_count FROM rental_locations
UNION ALL
    SELECT 'rental_locations' AS table_name, 'line_no' AS column_name, count_if(line_no IS NULL)::BIGINT AS null_count FROM rental_locations
UNION ALL
    SELECT 'production_calendar' AS table_name, 'location_id' AS column_name, count_if(location_id IS NULL)::BIGINT AS null_count FROM production_calendar
UNION ALL
    SELECT 'production_calendar' AS table_name, 'week_start_date' AS column_name, count_if(week_start_date IS NULL)::BIGINT AS null_count FROM production_calendar
UNION ALL
    SELECT 'production_calendar' AS table_name, 'production_count' AS column_name, count_if(production_count IS NULL)::BIGINT AS null_count FROM production_calendar
UNION ALL
    SELECT 'production_calendar' AS table_name, 'production_type' AS column_name, count_if(production_type IS NULL)::BIGINT AS null_count FROM production_calendar
UNION ALL
    SELECT 'production_calendar' AS table_name, 'production_size' AS column_name, count_if(production_size IS NULL)::BIGINT AS null_count FROM production_calendar
UNION ALL
    SELECT 'demand_weekly' AS table_name, 'sku_id' AS column_name, count_if(sku_id IS NULL)::BIGINT AS null_count FROM demand_weekly
UNION ALL
    SELECT 'demand_weekly' AS table_name, 'location_id' AS column_name, count_if(location_id IS NULL)::BIGINT AS null_count FROM demand_weekly
UNION ALL
    SELECT 'demand_weekly' AS table_name, 'week_start_date' AS column_name, count_if(week_start_date IS NULL)::BIGINT AS null_count FROM demand_weekly
UNION ALL
    SELECT 'demand_weekly' AS table_name, 'production_type' AS column_name, count_if(production_type IS NULL)::BIGINT AS null_count FROM demand_weekly
UNION ALL
    SELECT 'demand_weekly' AS table_name, 'production_size' AS column_name, count_if(production_size IS NULL)::BIGINT AS null_count FROM demand_weekly
UNION ALL
    SELECT 'demand_weekly' AS table_name, 'production_count' AS column_name, count_if(production_count IS NULL)::BIGINT AS null_count FROM demand_weekly
UNION ALL
    SELECT 'demand_weekly' AS table_name, 'season' AS column_name, count_if(season IS NULL)::BIGINT AS null_count FROM demand_weekly
UNION ALL
    SELECT 'demand_weekly' AS table_name, 'units_requested' AS column_name, count_if(units_requested IS NULL)::BIGINT AS null_count FROM demand_weekly
UNION ALL
    SELECT 'demand_weekly' AS table_name, 'line_no' AS column_name, count_if(line_no IS NULL)::BIGINT AS null_count FROM demand_weekly
UNION ALL
    SELECT 'demand_weekly' AS table_name, 'loaded_at' AS column_name, count_if(loaded_at IS NULL)::BIGINT AS null_count FROM demand_weekly
UNION ALL
    SELECT 'rental_requests' AS table_name, 'request_id' AS column_name, count_if(request_id IS NULL)::BIGINT AS null_count FROM rental_requests
UNION ALL
    SELECT 'rental_requests' AS table_name, 'sku_id' AS column_name, count_if(sku_id IS NULL)::BIGINT AS null_count FROM rental_requests
UNION ALL
    SELECT 'rental_requests' AS table_name, 'location_id' AS column_name, count_if(location_id IS NULL)::BIGINT AS null_count FROM rental_requests
UNION ALL
    SELECT 'rental_requests' AS table_name, 'requested_at' AS column_name, count_if(requested_at IS NULL)::BIGINT AS null_count FROM rental_requests
UNION ALL
    SELECT 'rental_requests' AS table_name, 'quantity' AS column_name, count_if(quantity IS NULL)::BIGINT AS null_count FROM rental_requests
UNION ALL
    SELECT 'rental_requests' AS table_name, 'channel' AS column_name, count_if(channel IS NULL)::BIGINT AS null_count FROM rental_requests
UNION ALL
    SELECT 'rental_requests' AS table_name, 'received_at' AS column_name, count_if(received_at IS NULL)::BIGINT AS null_count FROM rental_requests
UNION ALL
    SELECT 'rental_requests' AS table_name, 'note' AS column_name, count_if(note IS NULL)::BIGINT AS null_count FROM rental_requests
UNION ALL
    SELECT 'stock_snapshot' AS table_name, 'sku_id' AS column_name, count_if(sku_id IS NULL)::BIGINT AS null_count FROM stock_snapshot
UNION ALL
    SELECT 'stock_snapshot' AS table_name, 'location_id' AS column_name, count_if(location_id IS NULL)::BIGINT AS null_count FROM stock_snapshot
UNION ALL
    SELECT 'stock_snapshot' AS table_name, 'on_hand_qty' AS column_name, count_if(on_hand_qty IS NULL)::BIGINT AS null_count FROM stock_snapshot
UNION ALL
    SELECT 'stock_snapshot' AS table_name, 'counted_at' AS column_name, count_if(counted_at IS NULL)::BIGINT AS null_count FROM stock_snapshot
UNION ALL
    SELECT 'stock_snapshot' AS table_name, 'line_no' AS column_name, count_if(line_no IS NULL)::BIGINT AS null_count FROM stock_snapshot
) WHERE null_count > 0
