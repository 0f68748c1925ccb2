SELECT s.skill, count(DISTINCT s.posting_id)::BIGINT AS posting_count,
  count(*) FILTER (WHERE p.title_bucket = 'data analyst')::BIGINT AS data_analyst_count,
  count(*) FILTER (WHERE p.title_bucket = 'business analyst')::BIGINT AS business_analyst_count
FROM posting_skills s JOIN postings p ON p.posting_id = s.posting_id
GROUP BY s.skill ORDER BY posting_count DESC, s.skill
