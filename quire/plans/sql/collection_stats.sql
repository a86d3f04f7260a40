-- Per registered collection: entries by status, bytes and documents read, latest change.
WITH f AS (
  SELECT *, string_split(path, '/')[-1] AS name,
         CASE WHEN is_dir THEN 'directory'
              WHEN starts_with(string_split(path, '/')[-1], '_') OR starts_with(string_split(path, '/')[-1], '.') THEN 'hidden'
              ELSE 'read' END AS status
  FROM corpus_files WHERE collection_id IS NOT NULL
),
s AS (
  SELECT collection_id,
         count(*) FILTER (WHERE status = 'read') AS n_read,
         count(*) FILTER (WHERE status = 'hidden') AS n_hidden,
         count(*) FILTER (WHERE status = 'directory') AS n_dirs,
         coalesce(sum(length) FILTER (WHERE status = 'read'), 0) AS n_bytes,
         count(DISTINCT name) FILTER (WHERE status = 'read') AS n_docs,
         max(modified_at) AS last_modified
  FROM f GROUP BY collection_id
)
SELECT c.collection_id, c.name, coalesce(n_read, 0) AS n_read, coalesce(n_hidden, 0) AS n_hidden,
       coalesce(n_dirs, 0) AS n_dirs, CAST(coalesce(n_bytes, 0) AS BIGINT) AS n_bytes, coalesce(n_docs, 0) AS n_docs, last_modified
FROM collections c LEFT JOIN s USING (collection_id)
