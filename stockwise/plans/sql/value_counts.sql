SELECT 'production_type' AS column_name, production_type AS value, count(*)::BIGINT AS n FROM F WHERE production_type IS NOT NULL GROUP BY production_type
UNION ALL
SELECT 'production_size' AS column_name, production_size AS value, count(*)::BIGINT AS n FROM F WHERE production_size IS NOT NULL GROUP BY production_size
UNION ALL
SELECT 'season' AS column_name, season AS value, count(*)::BIGINT AS n FROM F WHERE season IS NOT NULL GROUP BY season
