SELECT l.location_name, sum(f.units_requested)::BIGINT AS total_demand, round(CAST(avg(f.units_requested) AS DECIMAL(38, 10)), 2)::DOUBLE AS avg_weekly_demand,
       count(DISTINCT f.sku_id)::BIGINT AS distinct_skus_rented
FROM F f JOIN L l USING (location_id) GROUP BY ALL
