SELECT 'equipment_catalog' AS table_name, 'equipment_category' AS column_name, value, coalesce(value IN ('Camera', 'Lens', 'Lighting', 'Audio', 'Grip', 'Battery', 'Monitor', 'Drone'), false) AS is_expected
FROM (SELECT DISTINCT equipment_category AS value FROM equipment_catalog)
UNION ALL
SELECT 'demand_weekly' AS table_name, 'production_type' AS column_name, value, coalesce(value IN ('Feature Film', 'Television', 'Commercial', 'Documentary', 'Music Video'), false) AS is_expected
FROM (SELECT DISTINCT production_type AS value FROM demand_weekly) WHERE value IS NOT NULL
UNION ALL
SELECT 'demand_weekly' AS table_name, 'production_size' AS column_name, value, coalesce(value IN ('Small', 'Medium', 'Large'), false) AS is_expected
FROM (SELECT DISTINCT production_size AS value FROM demand_weekly) WHERE value IS NOT NULL
UNION ALL
SELECT 'demand_weekly' AS table_name, 'season' AS column_name, value, coalesce(value IN ('Winter', 'Spring', 'Summer', 'Fall'), false) AS is_expected
FROM (SELECT DISTINCT season AS value FROM demand_weekly)
