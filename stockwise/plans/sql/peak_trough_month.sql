WITH M AS (SELECT month(week_start_date)::INT AS month, avg(units_requested) AS avg_demand FROM K GROUP BY 1)
SELECT (SELECT month FROM M ORDER BY avg_demand DESC, month LIMIT 1) AS peak_month,
       (SELECT month FROM M ORDER BY avg_demand ASC, month LIMIT 1) AS trough_month
