WITH SPREAD AS (
    SELECT e.equipment_category, stddev_samp(b.units_requested - b.ma4_forecast) AS s FROM BF b JOIN E e USING (sku_id)
    WHERE b.week_start_date < (SELECT cutoff FROM CUT) GROUP BY ALL
),
PAIRS AS (SELECT s.sku_id, s.location_id, e.equipment_category, e.unit_cost, ceil(e.lead_time_days / 7.0)::INT AS L FROM S s JOIN E e USING (sku_id)),
TRIALS AS (
    SELECT p.*, h.week_start_date, h.ma4_forecast,
           (SELECT sum(x.units_requested) FROM P x WHERE x.sku_id = h.sku_id AND x.location_id = h.location_id
            AND x.week_start_date >= h.week_start_date AND x.week_start_date < h.week_start_date + 7 * p.L) AS units
    FROM PAIRS p JOIN H h USING (sku_id, location_id)
    WHERE h.week_start_date + 7 * (p.L - 1) <= (SELECT max(week_start_date) FROM P)
),
LEVELS AS (SELECT * FROM (VALUES (0.90::DOUBLE, 1.2815515655446004::DOUBLE), (0.95::DOUBLE, 1.6448536269514722::DOUBLE), (0.99::DOUBLE, 2.3263478740408408::DOUBLE)) v(service_level, z)),
STOCK AS (
    SELECT equipment_category, service_level, sum(z * s * sqrt(L) * unit_cost) AS safety_stock_value
    FROM (SELECT DISTINCT sku_id, location_id, equipment_category, unit_cost, L FROM TRIALS) JOIN SPREAD USING (equipment_category) CROSS JOIN LEVELS GROUP BY ALL
)
SELECT t.equipment_category, l.service_level, count(*)::BIGINT AS trials,
       count_if(t.units <= t.ma4_forecast * t.L + l.z * x.s * sqrt(t.L)) / count(*)::DOUBLE AS covered_share, any_value(k.safety_stock_value) AS safety_stock_value
FROM TRIALS t JOIN SPREAD x USING (equipment_category) CROSS JOIN LEVELS l
JOIN STOCK k ON k.equipment_category = t.equipment_category AND k.service_level = l.service_level GROUP BY ALL
