-- Requests received more than ten minutes after they were sent.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM search_requests)
SELECT request_id, client_id, requested_at, received_at,
       (epoch_us(received_at) - epoch_us(requested_at)) / 1e6 AS lag_seconds
FROM r
WHERE epoch_us(received_at) - epoch_us(requested_at) > 600000000
