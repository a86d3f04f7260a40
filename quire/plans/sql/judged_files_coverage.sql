-- Whether every judged file is a readable corpus file.
WITH j AS (SELECT path, count(*) AS n_judgments FROM relevance_judgments GROUP BY path),
f AS (
  SELECT path,
         CASE WHEN is_dir THEN 'directory'
              WHEN starts_with(string_split(path, '/')[-1], '_') OR starts_with(string_split(path, '/')[-1], '.') THEN 'hidden'
              ELSE 'read' END AS status
  FROM corpus_files
)
SELECT j.path, n_judgments, coalesce(status, 'missing') AS status,
       CASE WHEN status = 'read' THEN string_split(j.path, '/')[-1] END AS doc_id
FROM j LEFT JOIN f USING (path)
