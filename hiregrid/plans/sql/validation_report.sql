, last AS (SELECT * FROM run_log ORDER BY run_timestamp DESC, run_id DESC LIMIT 1),
findings AS (
  SELECT 1 AS check_no, 'duplicate_keys' AS check_name,
    CASE WHEN n > 0 THEN 'FAIL' ELSE 'PASS' END AS status, n AS observed,
    printf('%d posting ids stored more than once', n) AS detail
  FROM (SELECT count(*)::BIGINT AS n FROM (SELECT posting_id FROM postings GROUP BY posting_id HAVING count(*) > 1))
  UNION ALL
  SELECT 2, 'salary_order', CASE WHEN n > 0 THEN 'WARN' ELSE 'PASS' END, n,
    printf('%d rows with salary_min > salary_max', n)
  FROM (SELECT count(*)::BIGINT AS n FROM postings WHERE salary_min IS NOT NULL AND salary_max IS NOT NULL
        AND NOT isnan(salary_min) AND NOT isnan(salary_max) AND salary_min > salary_max)
  UNION ALL
  SELECT 3, 'latest_run',
    CASE WHEN count(*) = 0 THEN 'INFO' WHEN max(malformed_skipped) > 0 THEN 'WARN' ELSE 'PASS' END,
    max(malformed_skipped),
    CASE WHEN count(*) = 0 THEN 'no runs logged' ELSE printf('malformed %d, api calls %d, pagination warnings %d',
      max(malformed_skipped), max(actual_api_calls), max(pagination_warnings)) END
  FROM last
  UNION ALL
  SELECT 4, 'table_counts', 'INFO', (SELECT count(*) FROM postings)::BIGINT,
    printf('postings %d, skill pairs %d, skills %d', (SELECT count(*) FROM postings),
      (SELECT count(*) FROM posting_skills), (SELECT count(DISTINCT skill) FROM posting_skills))
)
SELECT check_no::INTEGER AS check_no, check_name, status, observed, detail,
  CASE WHEN bool_or(status = 'FAIL') OVER () THEN 'failed' ELSE 'passed' END AS verdict
FROM findings
