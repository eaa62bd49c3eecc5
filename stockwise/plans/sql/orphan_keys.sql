SELECT 'sku_id' AS column_name, d.sku_id AS key_value FROM (SELECT DISTINCT sku_id FROM demand_weekly) d
WHERE NOT EXISTS (SELECT 1 FROM equipment_catalog e WHERE e.sku_id = d.sku_id)
UNION ALL
SELECT 'location_id', d.location_id FROM (SELECT DISTINCT location_id FROM demand_weekly) d
WHERE NOT EXISTS (SELECT 1 FROM rental_locations l WHERE l.location_id = d.location_id)
