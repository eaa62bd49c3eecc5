SELECT sku_id, location_id, week_start_date, count(*)::BIGINT AS n FROM demand_weekly GROUP BY ALL HAVING count(*) > 1
