SELECT 'dim_equipment' AS table_name, 'not_null:sku_id' AS constraint_name, (SELECT count_if(sku_id IS NULL) FROM E)::BIGINT AS violations
UNION ALL
SELECT 'dim_equipment' AS table_name, 'not_null:equipment_name' AS constraint_name, (SELECT count_if(equipment_name IS NULL) FROM E)::BIGINT AS violations
UNION ALL
SELECT 'dim_equipment' AS table_name, 'not_null:equipment_category' AS constraint_name, (SELECT count_if(equipment_category IS NULL) FROM E)::BIGINT AS violations
UNION ALL
SELECT 'dim_equipment' AS table_name, 'not_null:unit_cost' AS constraint_name, (SELECT count_if(unit_cost IS NULL) FROM E)::BIGINT AS violations
UNION ALL
SELECT 'dim_equipment' AS table_name, 'not_null:supplier' AS constraint_name, (SELECT count_if(supplier IS NULL) FROM E)::BIGINT AS violations
UNION ALL
SELECT 'dim_equipment' AS table_name, 'not_null:lead_time_days' AS constraint_name, (SELECT count_if(lead_time_days IS NULL) FROM E)::BIGINT AS violations
UNION ALL
SELECT 'dim_equipment' AS table_name, 'not_null:popularity_factor' AS constraint_name, (SELECT count_if(popularity_factor IS NULL) FROM E)::BIGINT AS violations
UNION ALL
SELECT 'dim_equipment', 'primary_key', ((SELECT count(*) FROM E) - (SELECT count(*) FROM (SELECT DISTINCT sku_id FROM E)))::BIGINT
UNION ALL
SELECT 'dim_location' AS table_name, 'not_null:location_id' AS constraint_name, (SELECT count_if(location_id IS NULL) FROM L)::BIGINT AS violations
UNION ALL
SELECT 'dim_location' AS table_name, 'not_null:location_name' AS constraint_name, (SELECT count_if(location_name IS NULL) FROM L)::BIGINT AS violations
UNION ALL
SELECT 'dim_location', 'primary_key', ((SELECT count(*) FROM L) - (SELECT count(*) FROM (SELECT DISTINCT location_id FROM L)))::BIGINT
UNION ALL
SELECT 'fact_demand_weekly' AS table_name, 'not_null:sku_id' AS constraint_name, (SELECT count_if(sku_id IS NULL) FROM F)::BIGINT AS violations
UNION ALL
SELECT 'fact_demand_weekly' AS table_name, 'not_null:location_id' AS constraint_name, (SELECT count_if(location_id IS NULL) FROM F)::BIGINT AS violations
UNION ALL
SELECT 'fact_demand_weekly' AS table_name, 'not_null:week_start_date' AS constraint_name, (SELECT count_if(week_start_date IS NULL) FROM F)::BIGINT AS violations
UNION ALL
SELECT 'fact_demand_weekly' AS table_name, 'not_null:production_type' AS constraint_name, (SELECT count_if(production_type IS NULL) FROM F)::BIGINT AS violations
UNION ALL
SELECT 'fact_demand_weekly' AS table_name, 'not_null:production_size' AS constraint_name, (SELECT count_if(production_size IS NULL) FROM F)::BIGINT AS violations
UNION ALL
SELECT 'fact_demand_weekly' AS table_name, 'not_null:production_count' AS constraint_name, (SELECT count_if(production_count IS NULL) FROM F)::BIGINT AS violations
UNION ALL
SELECT 'fact_demand_weekly' AS table_name, 'not_null:season' AS constraint_name, (SELECT count_if(season IS NULL) FROM F)::BIGINT AS violations
UNION ALL
SELECT 'fact_demand_weekly' AS table_name, 'not_null:units_requested' AS constraint_name, (SELECT count_if(units_requested IS NULL) FROM F)::BIGINT AS violations
UNION ALL
SELECT 'fact_demand_weekly' AS table_name, 'not_null:is_production_active' AS constraint_name, (SELECT count_if(is_production_active IS NULL) FROM F)::BIGINT AS violations
UNION ALL
SELECT 'fact_demand_weekly' AS table_name, 'not_null:year' AS constraint_name, (SELECT count_if(year IS NULL) FROM F)::BIGINT AS violations
UNION ALL
SELECT 'fact_demand_weekly' AS table_name, 'not_null:quarter' AS constraint_name, (SELECT count_if(quarter IS NULL) FROM F)::BIGINT AS violations
UNION ALL
SELECT 'fact_demand_weekly' AS table_name, 'not_null:month' AS constraint_name, (SELECT count_if(month IS NULL) FROM F)::BIGINT AS violations
UNION ALL
SELECT 'fact_demand_weekly' AS table_name, 'not_null:week_of_year' AS constraint_name, (SELECT count_if(week_of_year IS NULL) FROM F)::BIGINT AS violations
UNION ALL
SELECT 'fact_demand_weekly', 'primary_key', ((SELECT count(*) FROM F) - (SELECT count(*) FROM (SELECT DISTINCT sku_id, location_id, week_start_date FROM F)))::BIGINT
UNION ALL
SELECT 'fact_demand_weekly', 'foreign_key:sku_id', (SELECT count(*) FROM F t WHERE NOT EXISTS (SELECT 1 FROM E d WHERE d.sku_id = t.sku_id))::BIGINT
UNION ALL
SELECT 'fact_demand_weekly', 'foreign_key:location_id', (SELECT count(*) FROM F t WHERE NOT EXISTS (SELECT 1 FROM L d WHERE d.location_id = t.location_id))::BIGINT
UNION ALL
SELECT 'inventory_snapshot' AS table_name, 'not_null:sku_id' AS constraint_name, (SELECT count_if(sku_id IS NULL) FROM S)::BIGINT AS violations
UNION ALL
SELECT 'inventory_snapshot' AS table_name, 'not_null:location_id' AS constraint_name, (SELECT count_if(location_id IS NULL) FROM S)::BIGINT AS violations
UNION ALL
SELECT 'inventory_snapshot' AS table_name, 'not_null:on_hand_qty' AS constraint_name, (SELECT count_if(on_hand_qty IS NULL) FROM S)::BIGINT AS violations
UNION ALL
SELECT 'inventory_snapshot', 'primary_key', ((SELECT count(*) FROM S) - (SELECT count(*) FROM (SELECT DISTINCT sku_id, location_id FROM S)))::BIGINT
UNION ALL
SELECT 'inventory_snapshot', 'foreign_key:sku_id', (SELECT count(*) FROM S t WHERE NOT EXISTS (SELECT 1 FROM E d WHERE d.sku_id = t.sku_id))::BIGINT
UNION ALL
SELECT 'inventory_snapshot', 'foreign_key:location_id', (SELECT count(*) FROM S t WHERE NOT EXISTS (SELECT 1 FROM L d WHERE d.location_id = t.location_id))::BIGINT
