SELECT production_size, round(CAST(avg(units_requested) AS DECIMAL(38, 10)), 2)::DOUBLE AS avg_weekly_demand,
       CASE production_size WHEN 'Large' THEN 'High equipment need' WHEN 'Medium' THEN 'Moderate equipment need'
            WHEN 'Small' THEN 'Low equipment need' ELSE 'No active production' END AS interpretation
FROM F GROUP BY ALL
