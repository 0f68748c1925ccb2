, per AS (
  SELECT p.company, s.skill, count(DISTINCT s.posting_id)::BIGINT AS postings
  FROM posting_skills s JOIN postings p ON p.posting_id = s.posting_id WHERE p.company IS NOT NULL GROUP BY 1, 2
), c AS (SELECT company, count(DISTINCT posting_id)::BIGINT AS company_postings FROM postings WHERE company IS NOT NULL GROUP BY 1)
SELECT per.company, row_number() OVER (PARTITION BY per.company ORDER BY per.postings DESC, per.skill)::INTEGER AS rank,
  per.skill, per.postings, c.company_postings
FROM per JOIN c ON per.company = c.company QUALIFY rank <= 5
