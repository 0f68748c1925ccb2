, r AS (
  SELECT posting_id, salary_max,
    row_number() OVER (PARTITION BY posting_id ORDER BY pulled_at, combo_idx, page, pos, run_id) AS a,
    row_number() OVER (PARTITION BY posting_id ORDER BY pulled_at DESC, combo_idx DESC, page DESC, pos DESC, run_id DESC) AS d
  FROM norm WHERE salary_max IS NOT NULL
)
SELECT posting_id, max(salary_max) FILTER (WHERE a = 1) AS first_max, max(salary_max) FILTER (WHERE d = 1) AS last_max,
  count(DISTINCT salary_max)::BIGINT AS distinct_max,
  max(salary_max) FILTER (WHERE a = 1) <> max(salary_max) FILTER (WHERE d = 1) AS changed
FROM r GROUP BY posting_id HAVING count(*) >= 2
