SELECT 'equipment_catalog' AS table_name, 'unit_cost' AS column_name, count(unit_cost)::BIGINT AS n, (round_even((avg(unit_cost::DOUBLE)) * 100.0::DOUBLE, 0) / 100.0::DOUBLE) AS mean, (round_even((stddev_samp(unit_cost::DOUBLE)) * 100.0::DOUBLE, 0) / 100.0::DOUBLE) AS std, (round_even((min(unit_cost::DOUBLE)) * 100.0::DOUBLE, 0) / 100.0::DOUBLE) AS min, (round_even((quantile_cont(unit_cost::DOUBLE, 0.25)) * 100.0::DOUBLE, 0) / 100.0::DOUBLE) AS q25, (round_even((quantile_cont(unit_cost::DOUBLE, 0.5)) * 100.0::DOUBLE, 0) / 100.0::DOUBLE) AS q50, (round_even((quantile_cont(unit_cost::DOUBLE, 0.75)) * 100.0::DOUBLE, 0) / 100.0::DOUBLE) AS q75, (round_even((max(unit_cost::DOUBLE)) * 100.0::DOUBLE, 0) / 100.0::DOUBLE) AS max FROM equipment_catalog
UNION ALL
SELECT 'equipment_catalog' AS table_name, 'lead_time_days' AS column_name, count(lead_time_days)::BIGINT AS n, (round_even((avg(lead_time_days::DOUBLE)) * 100.0::DOUBLE, 0) / 100.0::DOUBLE) AS mean, (round_even((stddev_samp(lead_time_days::DOUBLE)) * 100.0::DOUBLE, 0) / 100.0::DOUBLE) AS std, (round_even((min(lead_time_days::DOUBLE)) * 100.0::DOUBLE, 0) / 100.0::DOUBLE) AS min, (round_even((quantile_cont(lead_time_days::DOUBLE, 0.25)) * 100.0::DOUBLE, 0) / 100.0::DOUBLE) AS q25, (round_even((quantile_cont(lead_time_days::DOUBLE, 0.5)) * 100.0::DOUBLE, 0) / 100.0::DOUBLE) AS q50, (round_even((quantile_cont(lead_time_days::DOUBLE, 0.75)) * 100.0::DOUBLE, 0) / 100.0::DOUBLE) AS q75, (round_even((max(lead_time_days::DOUBLE)) * 100.0::DOUBLE, 0) / 100.0::DOUBLE) AS max FROM equipment_catalog
UNION ALL
SELECT 'equipment_catalog' AS table_name, 'popularity_factor' AS column_name, count(popularity_factor)::BIGINT AS n, (round_even((avg(popularity_factor::DOUBLE)) * 100.0::DOUBLE, 0) / 100.0::DOUBLE) AS mean, (round_even((stddev_samp(popularity_factor::DOUBLE)) * 100.0::DOUBLE, 0) / 100.0::DOUBLE) AS std, (round_even((min(popularity_factor::DOUBLE)) * 100.0::DOUBLE, 0) / 100.0::DOUBLE) AS min, (round_even((quantile_cont(popularity_factor::DOUBLE, 0.25)) * 100.0::DOUBLE, 0) / 100.0::DOUBLE) AS q25, (round_even((quantile_cont(popularity_factor::DOUBLE, 0.5)) * 100.0::DOUBLE, 0) / 100.0::DOUBLE) AS q50, (round_even((quantile_cont(popularity_factor::DOUBLE, 0.75)) * 100.0::DOUBLE, 0) / 100.0::DOUBLE) AS q75, (round_even((max(popularity_factor::DOUBLE)) * 100.0::DOUBLE, 0) / 100.0::DOUBLE) AS max FROM equipment_catalog
UNION ALL
SELECT 'demand_weekly' AS table_name, 'units_requested' AS column_name, count(units_requested)::BIGINT AS n, (round_even((avg(units_requested::DOUBLE)) * 100.0::DOUBLE, 0) / 100.0::DOUBLE) AS mean, (round_even((stddev_samp(units_requested::DOUBLE)) * 100.0::DOUBLE, 0) / 100.0::DOUBLE) AS std, (round_even((min(units_requested::DOUBLE)) * 100.0::DOUBLE, 0) / 100.0::DOUBLE) AS min, (round_even((quantile_cont(units_requested::DOUBLE, 0.25)) * 100.0::DOUBLE, 0) / 100.0::DOUBLE) AS q25, (round_even((quantile_cont(units_requested::DOUBLE, 0.5)) * 100.0::DOUBLE, 0) / 100.0::DOUBLE) AS q50, (round_even((quantile_cont(units_requested::DOUBLE, 0.75)) * 100.0::DOUBLE, 0) / 100.0::DOUBLE) AS q75, (round_even((max(units_requested::DOUBLE)) * 100.0::DOUBLE, 0) / 100.0::DOUBLE) AS max FROM demand_weekly
UNION ALL
SELECT 'stock_snapshot' AS table_name, 'on_hand_qty' AS column_name, count(on_hand_qty)::BIGINT AS n, (round_even((avg(on_hand_qty::DOUBLE)) * 100.0::DOUBLE, 0) / 100.0::DOUBLE) AS mean, (round_even((stddev_samp(on_hand_qty::DOUBLE)) * 100.0::DOUBLE, 0) / 100.0::DOUBLE) AS std, (round_even((min(on_hand_qty::DOUBLE)) * 100.0::DOUBLE, 0) / 100.0::DOUBLE) AS min, (round_even((quantile_cont(on_hand_qty::DOUBLE, 0.25)) * 100.0::DOUBLE, 0) / 100.0::DOUBLE) AS q25, (round_even((quantile_cont(on_hand_qty::DOUBLE, 0.5)) * 100.0::DOUBLE, 0) / 100.0::DOUBLE) AS q50, (round_even((quantile_cont(on_hand_qty::DOUBLE, 0.75)) * 100.0::DOUBLE, 0) / 100.0::DOUBLE) AS q75, (round_even((max(on_hand_qty::DOUBLE)) * 100.0::DOUBLE, 0) / 100.0::DOUBLE) AS max FROM stock_snapshot
