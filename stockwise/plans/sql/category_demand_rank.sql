SELECT equipment_category, total_demand, (rank() OVER (ORDER BY total_demand DESC))::INT AS demand_rank
FROM (SELECT e.equipment_category, sum(f.units_requested)::BIGINT AS total_demand FROM F f JOIN E e USING (sku_id) GROUP BY ALL)
