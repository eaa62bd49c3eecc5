SELECT 'unit_cost <= 0' AS rule_name, count_if(unit_cost <= 0)::BIGINT AS violations FROM equipment_catalog
UNION ALL SELECT 'lead_time_days <= 0', count_if(lead_time_days <= 0)::BIGINT FROM equipment_catalog
UNION ALL SELECT 'units_requested < 0', count_if(units_requested < 0)::BIGINT FROM demand_weekly
UNION ALL SELECT 'production_count < 0', count_if(production_count < 0)::BIGINT FROM demand_weekly
UNION ALL SELECT 'on_hand_qty <= 0', count_if(on_hand_qty <= 0)::BIGINT FROM stock_snapshot
