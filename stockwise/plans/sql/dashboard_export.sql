SELECT 'dashboard_inventory_risk.csv' AS file_name, (SELECT count(*) FROM DIR)::BIGINT AS row_count
UNION ALL SELECT 'dashboard_forecast_vs_actual.csv', (SELECT count(*) FROM DFA)::BIGINT
UNION ALL SELECT 'dashboard_kpi_summary.csv', (SELECT count(*) FROM KPI)::BIGINT
