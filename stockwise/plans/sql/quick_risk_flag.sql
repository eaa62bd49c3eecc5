SELECT sku_id, equipment_name, equipment_category, lead_time_days, location_name, on_hand_qty,
       recent_avg_weekly_demand, lead_time_demand_estimate,
       CASE WHEN on_hand_qty < lead_time_demand_estimate THEN 'Potential Risk' ELSE 'Likely OK' END AS quick_risk_flag
FROM (SELECT s.sku_id, e.equipment_name, e.equipment_category, e.lead_time_days, l.location_name, s.on_hand_qty,
             r.recent_avg_weekly_demand, r.recent_avg_weekly_demand * e.lead_time_days / 7.0::DOUBLE AS lead_time_demand_estimate
      FROM S s JOIN RD r USING (sku_id, location_id) JOIN E e USING (sku_id) JOIN L l USING (location_id))
ORDER BY on_hand_qty - lead_time_demand_estimate ASC NULLS LAST, sku_id, location_name LIMIT 15
