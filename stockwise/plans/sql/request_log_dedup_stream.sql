SELECT request_id, sku_id, location_id, requested_at, quantity, channel, received_at, note FROM rental_requests
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at) = 1
