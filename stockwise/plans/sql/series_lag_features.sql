SELECT sku_id, location_id, week_start_date,
       lag(units_requested, 1) OVER w AS lag_1, lag(units_requested, 2) OVER w AS lag_2,
       lag(units_requested, 3) OVER w AS lag_3, lag(units_requested, 4) OVER w AS lag_4,
       CASE WHEN count(units_requested) OVER w4 = 4 THEN stddev_samp(units_requested) OVER w4 END AS rolling_4wk_std
FROM P
WINDOW w AS (PARTITION BY sku_id, location_id ORDER BY week_start_date),
       w4 AS (PARTITION BY sku_id, location_id ORDER BY week_start_date ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
