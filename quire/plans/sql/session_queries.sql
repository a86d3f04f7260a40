-- Sessions: a gap of more than thirty minutes in a client's requests starts a new one.
WITH r AS (SELECT DISTINCT ON (request_id) request_id, client_id, requested_at FROM search_requests),
o AS (SELECT *, lag(requested_at) OVER (PARTITION BY client_id ORDER BY requested_at, request_id) AS prev_at FROM r),
s AS (SELECT *, CASE WHEN prev_at IS NULL OR epoch_us(requested_at) - epoch_us(prev_at) > 1800000000 THEN 1 ELSE 0 END AS is_start FROM o),
n AS (SELECT *, sum(is_start) OVER (PARTITION BY client_id ORDER BY requested_at, request_id ROWS UNBOUNDED PRECEDING) AS session_no FROM s)
SELECT request_id, client_id, CAST(session_no AS BIGINT) AS session_no,
       row_number() OVER (PARTITION BY client_id, session_no ORDER BY requested_at, request_id) AS pos
FROM n
