SELECT month(week_start_date)::INT AS month, count(*)::BIGINT AS rows, avg(units_requested) AS avg_demand
FROM K GROUP BY 1 ORDER BY 1
