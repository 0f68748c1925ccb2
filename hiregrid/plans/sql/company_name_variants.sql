, n AS (
  SELECT posting_id, company,
    lower(regexp_replace(regexp_replace(company, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[\s\p{Z}]+', ' ', 'g')) AS normal_name
  FROM postings WHERE company IS NOT NULL
)
SELECT normal_name, list_sort(list(DISTINCT company)) AS variants, count(DISTINCT posting_id)::BIGINT AS postings
FROM n GROUP BY normal_name HAVING count(DISTINCT company) >= 2
