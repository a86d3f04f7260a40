-- Clean requests: one per request_id, with a query term and a known or no collection.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM search_requests)
SELECT request_id, client_id, session_id, requested_at, received_at, query_text, collection_id,
       CAST(len(list_filter(string_split(coalesce(query_text, ''), ' '), lambda x: x <> '')) AS BIGINT) AS n_terms
FROM r
WHERE len(list_filter(string_split(coalesce(query_text, ''), ' '), lambda x: x <> '')) > 0
  AND (collection_id IS NULL OR collection_id IN (SELECT collection_id FROM collections))
