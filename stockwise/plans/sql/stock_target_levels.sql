SELECT sku_id, location_id, avg(units_requested) AS recent_avg_weekly_demand,
       greatest(1.0::DOUBLE, round_even(avg(units_requested) * 4.0::DOUBLE * 1.0::DOUBLE, 0))::BIGINT AS target_on_hand
FROM P WHERE week_start_date > (SELECT max(week_start_date) FROM P) - 84 GROUP BY ALL
