SELECT expected_season, found_season, count(*)::BIGINT AS rows FROM (
    SELECT CASE WHEN month(week_start_date) IN (12, 1, 2) THEN 'Winter' WHEN month(week_start_date) IN (3, 4, 5) THEN 'Spring' WHEN month(week_start_date) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS expected_season, regexp_replace(season, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS found_season FROM demand_weekly
) WHERE expected_season IS DISTINCT FROM found_season GROUP BY ALL
