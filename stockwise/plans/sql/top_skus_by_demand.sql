SELECT f.sku_id, e.equipment_name, e.equipment_category, sum(f.units_requested)::BIGINT AS total_demand,
       round(CAST(avg(f.units_requested) AS DECIMAL(38, 10)), 2)::DOUBLE AS avg_weekly_demand, max(f.units_requested)::BIGINT AS max_weekly_demand
FROM F f JOIN E e USING (sku_id) GROUP BY ALL ORDER BY total_demand DESC, f.sku_id LIMIT 10
