SELECT 'demand_weekly' AS table_name, count_if(production_type IS NULL AND production_count <> 0)::BIGINT AS violations FROM demand_weekly
UNION ALL
SELECT 'production_calendar' AS table_name, count_if(production_type IS NULL AND production_count <> 0)::BIGINT AS violations FROM production_calendar
