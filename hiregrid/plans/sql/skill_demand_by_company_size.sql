, sizes AS (
  SELECT company, CASE WHEN count(DISTINCT posting_id) >= 100 THEN 'large'
                       WHEN count(DISTINCT posting_id) >= 10 THEN 'medium'
                       WHEN count(DISTINCT posting_id) >= 1 THEN 'small' END AS size_band
  FROM postings WHERE company IS NOT NULL GROUP BY company
), rows AS (
  SELECT DISTINCT s.posting_id, s.skill, p.company
  FROM (SELECT DISTINCT posting_id, skill FROM posting_skills) s
  JOIN postings p ON p.posting_id = s.posting_id WHERE p.company IS NOT NULL
)
SELECT z.size_band, r.skill, count(DISTINCT r.posting_id)::BIGINT AS postings,
  count(DISTINCT r.company)::BIGINT AS companies
FROM rows r JOIN sizes z ON r.company = z.company
GROUP BY z.size_band, r.skill
