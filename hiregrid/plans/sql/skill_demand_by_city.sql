SELECT p.city_query, s.skill, count(DISTINCT s.posting_id)::BIGINT AS postings,
  count(DISTINCT s.posting_id) FILTER (WHERE p.title_bucket = 'data analyst')::BIGINT AS data_analyst,
  count(DISTINCT s.posting_id) FILTER (WHERE p.title_bucket = 'business analyst')::BIGINT AS business_analyst
FROM posting_skills s JOIN postings p ON p.posting_id = s.posting_id GROUP BY 1, 2
