SELECT year(week_start_date)::INT AS year, count(*)::BIGINT AS weeks, avg(weekly_demand) AS avg_weekly_total
FROM (SELECT week_start_date, sum(units_requested) AS weekly_demand FROM K GROUP BY ALL) GROUP BY 1 ORDER BY 1
