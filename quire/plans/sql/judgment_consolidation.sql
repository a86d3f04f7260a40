-- One summary grade per (query, file) from each judge's latest non-NULL grade.
WITH l AS (
  SELECT query_text, path, judge_id, arg_max(grade, {'t': judged_at, 'id': judgment_id}) AS grade
  FROM relevance_judgments WHERE grade IS NOT NULL GROUP BY 1, 2, 3
)
SELECT query_text, path, count(*) AS n_judges, avg(grade) AS mean_grade, min(grade) AS min_grade, max(grade) AS max_grade
FROM l GROUP BY 1, 2
