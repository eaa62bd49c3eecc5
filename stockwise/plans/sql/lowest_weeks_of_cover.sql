SELECT s.sku_id, e.equipment_name, l.location_name, s.on_hand_qty,
       round(CAST(r.recent_avg_weekly_demand AS DECIMAL(38, 10)), 2)::DOUBLE AS recent_avg_weekly_demand,
       round(CAST(s.on_hand_qty::DOUBLE / nullif(r.recent_avg_weekly_demand, 0) AS DECIMAL(38, 10)), 2)::DOUBLE AS weeks_of_cover
FROM S s JOIN RD r USING (sku_id, location_id) JOIN E e USING (sku_id) JOIN L l USING (location_id)
ORDER BY weeks_of_cover ASC NULLS FIRST, s.sku_id, l.location_name LIMIT 15
