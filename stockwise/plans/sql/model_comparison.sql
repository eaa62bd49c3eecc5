WITH B AS (SELECT * FROM H WHERE naive_forecast IS NOT NULL AND ma4_forecast IS NOT NULL),
LONG AS (SELECT 'Naive (last week)' AS model, units_requested, units_requested - naive_forecast AS e FROM B
         UNION ALL SELECT '4-week Moving Average', units_requested, units_requested - ma4_forecast FROM B)
SELECT model, count(*)::BIGINT AS n_observations, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse,
       sum(abs(e)) / nullif(sum(abs(units_requested)), 0) AS wape FROM LONG GROUP BY model
