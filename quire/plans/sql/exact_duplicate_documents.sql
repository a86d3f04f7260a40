-- Visible non-empty files whose bytes equal another visible file's.
WITH v AS (
  SELECT file_id, path, content FROM corpus_files
  WHERE NOT is_dir AND NOT starts_with(string_split(path, '/')[-1], '_') AND NOT starts_with(string_split(path, '/')[-1], '.')
    AND octet_length(content) > 0
),
g AS (SELECT content, count(*) AS group_size, min(path) AS group_path FROM v GROUP BY content HAVING count(*) >= 2)
SELECT file_id, path, group_path, group_size FROM v JOIN g USING (content)
