WITH RL AS (
    SELECT request_id, regexp_replace(sku_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS sku_id, regexp_replace(location_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS location_id, date_trunc('week', requested_at AT TIME ZONE 'UTC')::DATE AS week_start_date,
           quantity, received_at FROM rental_requests
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at, quantity) = 1
)
SELECT sku_id, location_id, week_start_date, sum(coalesce(quantity, 0))::BIGINT AS units, count(*)::BIGINT AS request_lines
FROM RL WHERE location_id IS NOT NULL AND (received_at AT TIME ZONE 'UTC') < week_start_date + INTERVAL 14 DAY GROUP BY ALL
