SELECT CASE WHEN week_start_date < (SELECT cutoff FROM CUT) THEN 'train' ELSE 'test' END AS split,
       min(week_start_date) AS first_week, max(week_start_date) AS last_week,
       count(DISTINCT week_start_date)::BIGINT AS distinct_weeks, count(*)::BIGINT AS rows FROM P GROUP BY 1
