-- Base names shared by several visible files.
WITH v AS (
  SELECT string_split(path, '/')[-1] AS doc_id, path, collection_id FROM corpus_files
  WHERE NOT is_dir AND NOT starts_with(string_split(path, '/')[-1], '_') AND NOT starts_with(string_split(path, '/')[-1], '.')
)
SELECT doc_id, count(*) AS n_files, count(DISTINCT collection_id) AS n_collections, list_sort(list(path)) AS paths
FROM v GROUP BY doc_id HAVING count(*) >= 2
