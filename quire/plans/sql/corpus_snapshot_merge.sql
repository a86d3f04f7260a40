-- Current content of every path: the latest of its listing row and its valid changes.
WITH c AS (SELECT DISTINCT ON (change_id) *, lower(trim(op)) AS op2 FROM doc_changes),
v AS (
  SELECT change_id, path, op2 AS op, changed_at AS version_at, CASE WHEN op2 = 'delete' THEN NULL ELSE content END AS content
  FROM c
  WHERE path IS NOT NULL AND changed_at IS NOT NULL AND op2 IN ('upsert', 'delete')
    AND NOT (op2 = 'upsert' AND content IS NULL)
),
versions AS (
  SELECT path, file_id, 'upsert' AS op, modified_at AS version_at, 0 AS src, CAST(NULL AS BIGINT) AS change_id, content
  FROM corpus_files WHERE NOT is_dir
  UNION ALL
  SELECT path, CAST(NULL AS BIGINT), op, version_at, 1, change_id, content FROM v
),
w AS (
  SELECT path, max(file_id) AS file_id,
         arg_max({'op': op, 'content': content, 'at': version_at}, {'at': version_at, 'src': src, 'cid': change_id}) AS win
  FROM versions GROUP BY path
)
SELECT path, file_id, win.content AS content, CAST(octet_length(win.content) AS BIGINT) AS length, win.at AS modified_at
FROM w WHERE win.op = 'upsert'
