WITH offenders AS (
  SELECT 'duplicate_keys' AS check_name, posting_id FROM postings GROUP BY posting_id HAVING count(*) > 1
  UNION ALL
  SELECT 'salary_violations', posting_id FROM postings
  WHERE salary_min IS NOT NULL AND salary_max IS NOT NULL AND NOT isnan(salary_min) AND NOT isnan(salary_max)
    AND salary_min > salary_max
), numbered AS (
  SELECT check_name, posting_id, row_number() OVER (PARTITION BY check_name ORDER BY posting_id) AS n,
    count(*) OVER (PARTITION BY check_name) AS total FROM offenders
)
SELECT check_name, n::INTEGER AS n, posting_id, total::BIGINT AS total, (total - LEAST(total, 10))::BIGINT AS remainder
FROM numbered WHERE n <= 10
