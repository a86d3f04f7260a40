-- Every listing entry as read, hidden or directory.
SELECT file_id, string_split(path, '/')[-1] AS base_name,
       CASE WHEN is_dir THEN 'directory'
            WHEN starts_with(string_split(path, '/')[-1], '_') OR starts_with(string_split(path, '/')[-1], '.') THEN 'hidden'
            ELSE 'read' END AS status,
       CASE WHEN is_dir THEN NULL ELSE coalesce(octet_length(content), 0) = 0 END AS is_empty
FROM corpus_files
