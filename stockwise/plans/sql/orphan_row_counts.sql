SELECT d.sku_id, count(*)::BIGINT AS orphaned_rows FROM demand_weekly d
WHERE NOT EXISTS (SELECT 1 FROM equipment_catalog e WHERE e.sku_id = d.sku_id) GROUP BY d.sku_id
