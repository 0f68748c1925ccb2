WITH v AS (
  SELECT CASE WHEN EXISTS (SELECT posting_id FROM postings GROUP BY posting_id HAVING count(*) > 1)
         THEN 'failed' ELSE 'passed' END AS verdict
)
SELECT verdict, 4 AS findings FROM v UNION ALL SELECT verdict, 4 FROM v
