SELECT week_start_date, units_requested, naive_forecast, ma4_forecast FROM BF
WHERE sku_id = (SELECT min(sku_id) FROM P) AND location_id = 'LOC-01'
  AND naive_forecast IS NOT NULL AND ma4_forecast IS NOT NULL
ORDER BY week_start_date LIMIT 8
