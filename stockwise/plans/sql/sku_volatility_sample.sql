SELECT sku_id, mean, std, std / nullif(mean, 0) AS cv, equipment_name
FROM (SELECT f.sku_id, e.equipment_name, avg(f.units_requested) AS mean, stddev_samp(f.units_requested) AS std
      FROM F f JOIN E e USING (sku_id) GROUP BY ALL)
ORDER BY cv DESC NULLS LAST, sku_id LIMIT 10
