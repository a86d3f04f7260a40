-- Clean changes: one per change_id, with a path, a time, a known operation and, for upserts, content.
WITH c AS (SELECT DISTINCT ON (change_id) *, lower(trim(op)) AS op2 FROM doc_changes)
SELECT change_id, path, op2 AS op, changed_at, received_at,
       CASE WHEN op2 = 'delete' THEN NULL ELSE content END AS content
FROM c
WHERE path IS NOT NULL AND changed_at IS NOT NULL AND op2 IN ('upsert', 'delete')
  AND NOT (op2 = 'upsert' AND content IS NULL)
