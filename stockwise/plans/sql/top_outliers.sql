SELECT d.sku_id, d.location_id, d.week_start_date, e.equipment_category, e.popularity_factor, d.production_size, d.units_requested
FROM demand_weekly d JOIN equipment_catalog e ON e.sku_id = d.sku_id
WHERE d.units_requested > (SELECT q3 + 3.0::DOUBLE * (q3 - q1) FROM (SELECT quantile_cont(units_requested::DOUBLE, 0.25) AS q1,
        quantile_cont(units_requested::DOUBLE, 0.75) AS q3 FROM demand_weekly))
ORDER BY d.units_requested DESC, d.sku_id, d.location_id, d.week_start_date, e.equipment_category, e.popularity_factor
LIMIT 5
