, shown AS (
  SELECT * FROM (SELECT posting_id, run_id, pulled_at, title, salary_min, salary_max, description,
      row_number() OVER (PARTITION BY posting_id, run_id ORDER BY combo_idx, page, pos) AS rn FROM norm) WHERE rn = 1
), marked AS (
  SELECT *, CASE WHEN row_number() OVER w > 1 AND title IS NOT DISTINCT FROM lag(title) OVER w
      AND salary_min IS NOT DISTINCT FROM lag(salary_min) OVER w AND salary_max IS NOT DISTINCT FROM lag(salary_max) OVER w
      AND description IS NOT DISTINCT FROM lag(description) OVER w THEN 0 ELSE 1 END AS starts
  FROM shown WINDOW w AS (PARTITION BY posting_id ORDER BY pulled_at, run_id)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY posting_id ORDER BY pulled_at, run_id)::INTEGER AS version FROM marked
), versions AS (
  SELECT posting_id, version, min(pulled_at) AS valid_from, count(*)::BIGINT AS runs, any_value(title) AS title,
    any_value(salary_min) AS salary_min, any_value(salary_max) AS salary_max, any_value(description) AS description
  FROM numbered GROUP BY posting_id, version
)
SELECT posting_id, version, valid_from, lead(valid_from) OVER (PARTITION BY posting_id ORDER BY version) AS valid_to,
  runs, title, salary_min, salary_max, description
FROM versions
