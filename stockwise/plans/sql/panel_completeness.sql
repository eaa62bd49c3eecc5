SELECT table_name, expected_rows, actual_rows, expected_rows = actual_rows AS is_match FROM (
    SELECT 'demand_weekly' AS table_name,
           ((SELECT count(*) FROM (SELECT DISTINCT sku_id, location_id FROM demand_weekly))
            * (SELECT count(DISTINCT week_start_date) FROM demand_weekly))::BIGINT AS expected_rows,
           (SELECT count(*) FROM demand_weekly)::BIGINT AS actual_rows
    UNION ALL
    SELECT 'stock_snapshot', (SELECT count(*) FROM (SELECT DISTINCT sku_id, location_id FROM demand_weekly))::BIGINT,
           (SELECT count(*) FROM stock_snapshot)::BIGINT
)
