, all_postings AS (
  SELECT posting_id, title_bucket FROM postings
  UNION ALL SELECT posting_id, title_bucket FROM landing_added
), all_pairs AS (
  SELECT posting_id, skill FROM posting_skills
  UNION ALL
  SELECT DISTINCT h.posting_id, h.skill FROM landing_hits h
  WHERE NOT EXISTS (SELECT 1 FROM posting_skills s WHERE s.posting_id = h.posting_id AND s.skill = h.skill)
)
SELECT s.skill, count(DISTINCT s.posting_id)::BIGINT AS posting_count,
  count(*) FILTER (WHERE p.title_bucket = 'data analyst')::BIGINT AS data_analyst_count,
  count(*) FILTER (WHERE p.title_bucket = 'business analyst')::BIGINT AS business_analyst_count
FROM all_pairs s JOIN all_postings p ON p.posting_id = s.posting_id
GROUP BY s.skill
