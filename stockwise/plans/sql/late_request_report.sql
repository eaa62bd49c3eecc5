WITH RL AS (
    SELECT request_id, date_trunc('week', requested_at AT TIME ZONE 'UTC')::DATE AS week_start_date, received_at, quantity FROM rental_requests
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at, quantity) = 1
), RL2 AS (SELECT *, (received_at AT TIME ZONE 'UTC') >= week_start_date + INTERVAL 14 DAY AS late FROM RL)
SELECT week_start_date, count(*)::BIGINT AS requests, count_if(late)::BIGINT AS late_requests,
       coalesce(sum(CASE WHEN late THEN coalesce(quantity, 0) END), 0)::BIGINT AS late_units,
       count_if(late) / count(*) AS late_share
FROM RL2 GROUP BY ALL ORDER BY week_start_date
