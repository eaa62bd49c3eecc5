WITH FT AS (SELECT sku_id, location_id, sum(units_requested) AS fact_units, count(*) AS fact_weeks FROM F GROUP BY ALL),
PT AS (SELECT sku_id, location_id, sum(units_requested) AS request_units FROM P GROUP BY ALL)
SELECT coalesce(f.sku_id, p.sku_id) AS sku_id, coalesce(f.location_id, p.location_id) AS location_id,
       coalesce(f.fact_units, 0)::BIGINT AS fact_units, coalesce(p.request_units, 0)::BIGINT AS request_units,
       (coalesce(f.fact_units, 0) - coalesce(p.request_units, 0))::BIGINT AS difference,
       coalesce(f.fact_weeks, 0)::BIGINT AS fact_weeks
FROM FT f FULL OUTER JOIN PT p ON f.sku_id = p.sku_id AND f.location_id = p.location_id
