WITH TOP1 AS (SELECT sku_id FROM F GROUP BY sku_id ORDER BY sum(units_requested) DESC, sku_id LIMIT 1),
WKLY AS (SELECT week_start_date, sum(units_requested)::BIGINT AS weekly_demand FROM F
         WHERE sku_id = (SELECT sku_id FROM TOP1) GROUP BY ALL)
SELECT week_start_date, weekly_demand,
       round(CAST(avg(weekly_demand) OVER (ORDER BY week_start_date ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS DECIMAL(38, 10)), 2)::DOUBLE AS rolling_4wk_avg
FROM WKLY ORDER BY week_start_date LIMIT 15
