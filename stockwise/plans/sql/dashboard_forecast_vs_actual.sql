SELECT * FROM DFA ORDER BY sku_id, location_id, week_start_date
