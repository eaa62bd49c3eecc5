SELECT min(week_start_date) AS first_week, max(week_start_date) AS last_week,
       count(DISTINCT week_start_date)::BIGINT AS distinct_weeks,
       count(DISTINCT CASE WHEN isodow(week_start_date) <> 1 THEN week_start_date END)::BIGINT AS non_monday_dates
FROM demand_weekly
