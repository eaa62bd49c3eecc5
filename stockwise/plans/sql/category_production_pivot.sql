SELECT e.equipment_category, avg(f.units_requested) FILTER (WHERE f.production_type = 'Feature Film') AS feature_film, avg(f.units_requested) FILTER (WHERE f.production_type = 'Television') AS television, avg(f.units_requested) FILTER (WHERE f.production_type = 'Commercial') AS commercial, avg(f.units_requested) FILTER (WHERE f.production_type = 'Documentary') AS documentary, avg(f.units_requested) FILTER (WHERE f.production_type = 'Music Video') AS music_video
FROM F f JOIN E e USING (sku_id) WHERE f.is_production_active GROUP BY ALL ORDER BY 1
