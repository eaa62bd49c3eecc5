SELECT sku_id, avg(units_requested) AS sku_train_avg_demand FROM P
WHERE week_start_date < (SELECT cutoff FROM CUT) GROUP BY ALL
