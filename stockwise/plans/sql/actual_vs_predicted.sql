SELECT sku_id, location_id, week_start_date, f AS forecast, units_requested AS actual,
       (SELECT greatest(max(f), max(units_requested::DOUBLE)) FROM HE) AS axis_max FROM HE
