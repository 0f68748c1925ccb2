, last AS (SELECT * FROM run_log ORDER BY run_timestamp DESC, run_id DESC LIMIT 1),
d AS (SELECT count(*)::BIGINT AS n FROM (SELECT posting_id FROM postings GROUP BY posting_id HAVING count(*) > 1))
SELECT CASE WHEN (SELECT n FROM d) > 0 THEN 'failed' ELSE 'passed' END AS verdict,
  (SELECT n FROM d) AS duplicate_ids,
  (SELECT count(*) FROM postings WHERE salary_min IS NOT NULL AND salary_max IS NOT NULL
     AND NOT isnan(salary_min) AND NOT isnan(salary_max) AND salary_min > salary_max)::BIGINT AS salary_warnings,
  (SELECT max(malformed_skipped) FROM last) AS latest_malformed,
  (SELECT count(*) FROM postings)::BIGINT AS postings, (SELECT count(*) FROM posting_skills)::BIGINT AS pairs,
  (SELECT count(DISTINCT skill) FROM posting_skills)::BIGINT AS skills
