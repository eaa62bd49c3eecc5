SELECT week_start_date, count(*)::BIGINT AS n_observations,
       avg(abs(units_requested - naive_forecast)) AS naive_forecast_mae,
       sum(abs(units_requested - naive_forecast)) / nullif(sum(abs(units_requested)), 0) AS naive_forecast_wape,
       avg(abs(units_requested - ma4_forecast)) AS ma4_forecast_mae,
       sum(abs(units_requested - ma4_forecast)) / nullif(sum(abs(units_requested)), 0) AS ma4_forecast_wape
FROM H WHERE naive_forecast IS NOT NULL AND ma4_forecast IS NOT NULL
GROUP BY week_start_date ORDER BY week_start_date
