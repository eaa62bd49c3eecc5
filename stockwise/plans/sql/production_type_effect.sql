SELECT production_type, count(*)::BIGINT AS weeks_observed, sum(units_requested)::BIGINT AS total_demand,
       round(CAST(avg(units_requested) AS DECIMAL(38, 10)), 2)::DOUBLE AS avg_weekly_demand FROM F GROUP BY ALL
