SELECT q1, q3, q3 - q1 AS iqr, q3 + 3.0::DOUBLE * (q3 - q1) AS upper_fence,
       (SELECT count(*) FROM demand_weekly WHERE units_requested > q3 + 3.0::DOUBLE * (q3 - q1))::BIGINT AS rows_above,
       100.0::DOUBLE * (SELECT count(*) FROM demand_weekly WHERE units_requested > q3 + 3.0::DOUBLE * (q3 - q1))
           / (SELECT count(*) FROM demand_weekly) AS pct_above
FROM (SELECT quantile_cont(units_requested::DOUBLE, 0.25) AS q1, quantile_cont(units_requested::DOUBLE, 0.75) AS q3 FROM demand_weekly)
