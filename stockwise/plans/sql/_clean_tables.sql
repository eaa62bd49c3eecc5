-- Clean tables and derived frames shared by the reference queries (DuckDB).
WITH
E AS (
    SELECT sku_id, equipment_name, equipment_category, unit_cost, supplier, lead_time_days, popularity_factor
    FROM (
        SELECT regexp_replace(sku_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS sku_id, regexp_replace(equipment_name, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS equipment_name,
               regexp_replace(equipment_category, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS equipment_category, unit_cost, regexp_replace(supplier, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS supplier,
               lead_time_days, popularity_factor, line_no
        FROM equipment_catalog
    )
    QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY line_no, equipment_name, equipment_category, unit_cost, supplier, lead_time_days, popularity_factor) = 1
),
L AS (
    SELECT location_id, location_name
    FROM (SELECT regexp_replace(location_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS location_id, regexp_replace(location_name, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS location_name, line_no FROM rental_locations)
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY line_no, location_name) = 1
),
F0 AS (
    SELECT regexp_replace(sku_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS sku_id, regexp_replace(location_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS location_id, week_start_date,
           regexp_replace(coalesce(production_type, 'No Active Production'), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS production_type,
           regexp_replace(coalesce(production_size, 'No Active Production'), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS production_size,
           production_count, regexp_replace(season, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS season, units_requested, line_no
    FROM demand_weekly
),
F AS (
    SELECT sku_id, location_id, week_start_date, production_type, production_size, production_count, season,
           units_requested, production_count > 0 AS is_production_active, year(week_start_date)::INT AS year,
           quarter(week_start_date)::INT AS quarter, month(week_start_date)::INT AS month,
           weekofyear(week_start_date)::INT AS week_of_year
    FROM F0
    QUALIFY row_number() OVER (PARTITION BY sku_id, location_id, week_start_date
                               ORDER BY line_no, production_type, production_size, production_count, season, units_requested) = 1
),
S AS (
    SELECT sku_id, location_id, on_hand_qty
    FROM (SELECT regexp_replace(sku_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS sku_id, regexp_replace(location_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS location_id, on_hand_qty, line_no FROM stock_snapshot)
    QUALIFY row_number() OVER (PARTITION BY sku_id, location_id ORDER BY line_no, on_hand_qty) = 1
),
K AS (SELECT * FROM F WHERE sku_id IN (SELECT sku_id FROM E)),
SK AS (SELECT DISTINCT regexp_replace(sku_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS sku_id FROM equipment_catalog),
LOCS AS (SELECT DISTINCT regexp_replace(location_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS location_id FROM rental_locations),
WK AS (
    SELECT unnest(generate_series(lo, hi, INTERVAL 7 DAY))::DATE AS week_start_date
    FROM (SELECT (min(week_start_date) + ((7 - isodow(min(week_start_date)) + 1) % 7)::INT)::TIMESTAMP AS lo,
                 max(week_start_date)::TIMESTAMP AS hi FROM production_calendar)
),
RQ AS (
    SELECT request_id, regexp_replace(sku_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS sku_id, regexp_replace(location_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS location_id,
           date_trunc('week', requested_at AT TIME ZONE 'UTC')::DATE AS week_start_date, quantity
    FROM rental_requests
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at, quantity) = 1
),
RW AS (
    SELECT sku_id, location_id, week_start_date, sum(coalesce(quantity, 0))::BIGINT AS units
    FROM RQ WHERE location_id IS NOT NULL GROUP BY ALL
),
CTX AS (
    SELECT location_id, week_start_date, production_count, production_type, production_size
    FROM (SELECT regexp_replace(location_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS location_id, week_start_date, production_count,
                 regexp_replace(production_type, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS production_type, regexp_replace(production_size, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS production_size
          FROM production_calendar)
    QUALIFY row_number() OVER (PARTITION BY location_id, week_start_date
                               ORDER BY production_count, production_type, production_size) = 1
),
P AS (
    SELECT s.sku_id, l.location_id, w.week_start_date,
           coalesce(c.production_type, 'No Active Production') AS production_type,
           coalesce(c.production_size, 'No Active Production') AS production_size,
           coalesce(c.production_count, 0)::BIGINT AS production_count,
           CASE WHEN month(w.week_start_date) IN (12, 1, 2) THEN 'Winter' WHEN month(w.week_start_date) IN (3, 4, 5) THEN 'Spring' WHEN month(w.week_start_date) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season,
           coalesce(rw.units, 0)::BIGINT AS units_requested,
           coalesce(c.production_count, 0) > 0 AS is_production_active,
           year(w.week_start_date)::INT AS year, quarter(w.week_start_date)::INT AS quarter,
           month(w.week_start_date)::INT AS month, weekofyear(w.week_start_date)::INT AS week_of_year
    FROM SK s CROSS JOIN LOCS l CROSS JOIN WK w
    LEFT JOIN RW rw ON rw.sku_id = s.sku_id AND rw.location_id = l.location_id AND rw.week_start_date = w.week_start_date
    LEFT JOIN CTX c ON c.location_id = l.location_id AND c.week_start_date = w.week_start_date
),
CUT AS (SELECT min(week_start_date) AS cutoff FROM (SELECT DISTINCT week_start_date FROM P ORDER BY 1 DESC LIMIT 10)),
BF AS (
    SELECT sku_id, location_id, week_start_date, units_requested,
           (lag(units_requested) OVER (PARTITION BY sku_id, location_id ORDER BY week_start_date))::DOUBLE AS naive_forecast,
           CASE WHEN count(units_requested) OVER w4 = 4 THEN avg(units_requested) OVER w4 END AS ma4_forecast
    FROM P
    WINDOW w4 AS (PARTITION BY sku_id, location_id ORDER BY week_start_date ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
),
H AS (SELECT * FROM BF WHERE week_start_date >= (SELECT cutoff FROM CUT)),
HE AS (SELECT *, ma4_forecast AS f, units_requested - ma4_forecast AS e FROM H WHERE ma4_forecast IS NOT NULL),
AVGF AS (SELECT sku_id, location_id, avg(f) AS avg_weekly_forecast_demand FROM HE GROUP BY ALL),
ERR AS (
    SELECT e.equipment_category, count(*)::BIGINT AS n_observations, avg(h.e) AS mean_error, stddev_samp(h.e) AS std_error,
           avg(abs(h.e)) AS mae, sum(abs(h.e)) / nullif(sum(abs(h.units_requested)), 0) AS wape
    FROM HE h JOIN E e USING (sku_id) GROUP BY ALL
),
REC0 AS (
    SELECT s.sku_id, s.location_id, s.on_hand_qty, e.equipment_name, e.equipment_category, e.lead_time_days,
           a.avg_weekly_forecast_demand, r.std_error, e.lead_time_days::DOUBLE / 7.0::DOUBLE AS lead_time_weeks
    FROM S s LEFT JOIN E e USING (sku_id) LEFT JOIN AVGF a USING (sku_id, location_id)
    LEFT JOIN ERR r ON r.equipment_category = e.equipment_category
),
REC1 AS (
    SELECT *, avg_weekly_forecast_demand * lead_time_weeks AS lead_time_demand,
           1.6448536269514722::DOUBLE * std_error * sqrt(lead_time_weeks) AS safety_stock
    FROM REC0
),
REC2 AS (
    SELECT *, lead_time_demand + safety_stock AS reorder_point,
           CASE WHEN avg_weekly_forecast_demand <> 0 THEN on_hand_qty::DOUBLE / avg_weekly_forecast_demand END AS weeks_of_cover,
           avg_weekly_forecast_demand IS NOT NULL AND std_error IS NOT NULL AND lead_time_days IS NOT NULL AS complete
    FROM REC1
),
REC AS (
    SELECT sku_id, location_id, on_hand_qty, equipment_name, equipment_category, lead_time_days,
           avg_weekly_forecast_demand, std_error, (round_even((lead_time_weeks) * 100.0::DOUBLE, 0) / 100.0::DOUBLE) AS lead_time_weeks,
           (round_even((lead_time_demand) * 100.0::DOUBLE, 0) / 100.0::DOUBLE) AS lead_time_demand, (round_even((safety_stock) * 100.0::DOUBLE, 0) / 100.0::DOUBLE) AS safety_stock,
           (round_even((reorder_point) * 100.0::DOUBLE, 0) / 100.0::DOUBLE) AS reorder_point, (round_even((weeks_of_cover) * 100.0::DOUBLE, 0) / 100.0::DOUBLE) AS weeks_of_cover,
           CASE WHEN NOT complete THEN NULL WHEN on_hand_qty < safety_stock THEN 'Critical'
                WHEN on_hand_qty < reorder_point THEN 'Reorder Now' ELSE 'OK' END AS risk_status,
           CASE WHEN complete THEN round_even(greatest(reorder_point - on_hand_qty, 0.0::DOUBLE), 0)::BIGINT END AS reorder_qty_recommended
    FROM REC2
),
RD AS (
    SELECT sku_id, location_id, avg(units_requested) AS recent_avg_weekly_demand FROM F
    WHERE week_start_date > (SELECT max(week_start_date) FROM F) - 84 GROUP BY ALL
),
DIR AS (
    SELECT r.sku_id, e.equipment_name, e.equipment_category, r.location_id, l.location_name, s.on_hand_qty,
           round(CAST(r.avg_weekly_forecast_demand AS DECIMAL(38, 10)), 2)::DOUBLE AS avg_weekly_forecast_demand, e.lead_time_days, r.lead_time_demand,
           r.safety_stock, r.reorder_point, r.weeks_of_cover, r.risk_status, r.reorder_qty_recommended
    FROM REC r JOIN E e USING (sku_id) JOIN L l USING (location_id) JOIN S s USING (sku_id, location_id)
),
DFA AS (
    SELECT h.sku_id, e.equipment_name, e.equipment_category, h.location_id, l.location_name, h.week_start_date,
           p.units_requested AS actual_demand, h.naive_forecast, h.ma4_forecast
    FROM H h JOIN P p USING (sku_id, location_id, week_start_date) JOIN E e USING (sku_id) JOIN L l USING (location_id)
),
KPI AS (
    SELECT e.equipment_category, count(*)::BIGINT AS sku_locations,
           count_if(r.risk_status = 'Critical')::BIGINT AS critical_count,
           count_if(r.risk_status = 'Reorder Now')::BIGINT AS reorder_now_count,
           count_if(r.risk_status = 'OK')::BIGINT AS ok_count,
           sum(r.reorder_qty_recommended)::BIGINT AS total_units_to_reorder
    FROM REC r JOIN E e USING (sku_id) GROUP BY ALL
)
