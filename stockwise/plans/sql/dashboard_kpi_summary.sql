SELECT * FROM KPI ORDER BY critical_count DESC, equipment_category
