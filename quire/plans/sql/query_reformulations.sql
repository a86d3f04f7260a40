-- Consecutive requests of one session whose query strings differ.
WITH r AS (SELECT DISTINCT ON (request_id) request_id, client_id, requested_at, query_text FROM search_requests),
o AS (
  SELECT *, lag(requested_at) OVER w AS prev_at, lag(query_text) OVER w AS prev_query
  FROM r WINDOW w AS (PARTITION BY client_id ORDER BY requested_at, request_id)
)
SELECT prev_query AS from_query, query_text AS to_query, count(*) AS n_pairs
FROM o
WHERE prev_at IS NOT NULL AND epoch_us(requested_at) - epoch_us(prev_at) <= 1800000000
  AND prev_query IS NOT NULL AND query_text IS NOT NULL AND prev_query <> query_text
GROUP BY 1, 2
