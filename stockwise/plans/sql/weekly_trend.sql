SELECT week_start_date, weekly_demand,
       avg(weekly_demand) OVER (ORDER BY week_start_date ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS rolling_8wk_avg
FROM (SELECT week_start_date, sum(units_requested)::BIGINT AS weekly_demand FROM K GROUP BY ALL) ORDER BY week_start_date
