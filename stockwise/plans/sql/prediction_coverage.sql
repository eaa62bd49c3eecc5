SELECT count(*)::BIGINT AS rows, count(DISTINCT week_start_date)::BIGINT AS weeks,
       count(DISTINCT sku_id)::BIGINT AS skus,
       (SELECT count(DISTINCT e.equipment_category) FROM (SELECT DISTINCT sku_id FROM HE) h JOIN E e USING (sku_id))::BIGINT AS categories
FROM HE
