SELECT 'risk_rows' AS check_name, (SELECT count(*) FROM DIR)::BIGINT AS value
UNION ALL SELECT 'forecast_rows', (SELECT count(*) FROM DFA)::BIGINT
UNION ALL SELECT 'kpi_rows', (SELECT count(*) FROM KPI)::BIGINT
UNION ALL SELECT 'total_units_to_reorder', (SELECT coalesce(sum(reorder_qty_recommended), 0) FROM DIR)::BIGINT
UNION ALL SELECT 'critical', (SELECT count_if(risk_status = 'Critical') FROM DIR)::BIGINT
UNION ALL SELECT 'reorder_now', (SELECT count_if(risk_status = 'Reorder Now') FROM DIR)::BIGINT
UNION ALL SELECT 'ok', (SELECT count_if(risk_status = 'OK') FROM DIR)::BIGINT
