SELECT sku_id, equipment_name, round(CAST(m AS DECIMAL(38, 10)), 2)::DOUBLE AS mean_weekly_demand, round(CAST(s AS DECIMAL(38, 10)), 2)::DOUBLE AS stddev_weekly_demand,
       round(CAST(s / nullif(m, 0) AS DECIMAL(38, 10)), 2)::DOUBLE AS coefficient_of_variation
FROM (SELECT f.sku_id, e.equipment_name, avg(f.units_requested) AS m, stddev_pop(f.units_requested) AS s
      FROM F f JOIN E e USING (sku_id) GROUP BY ALL)
ORDER BY coefficient_of_variation DESC NULLS LAST, sku_id LIMIT 10
