SELECT * FROM DIR ORDER BY CASE risk_status WHEN 'Critical' THEN 0 WHEN 'Reorder Now' THEN 1 WHEN 'OK' THEN 2 ELSE 3 END, reorder_qty_recommended DESC NULLS LAST, sku_id, location_id
