WITH CL AS (
    SELECT DISTINCT request_id, regexp_replace(location_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS location_id,
           coalesce(lower(regexp_replace(channel, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), 'unknown') AS channel, quantity
    FROM rental_requests
), CM AS (
    SELECT location_id, channel, count(*)::BIGINT AS request_lines, sum(coalesce(quantity, 0))::BIGINT AS units
    FROM CL WHERE location_id IS NOT NULL GROUP BY ALL
)
SELECT location_id, channel, request_lines, units,
       request_lines / sum(request_lines) OVER (PARTITION BY location_id) AS line_share
FROM CM ORDER BY location_id, channel
