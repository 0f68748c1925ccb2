SELECT 'skill_demand' AS dataset, count(DISTINCT skill)::BIGINT AS rows FROM posting_skills
UNION ALL SELECT 'salary_by_city', count(*)::BIGINT FROM (SELECT DISTINCT city_query FROM postings)
UNION ALL SELECT 'postings_by_bucket', count(*)::BIGINT FROM (SELECT DISTINCT title_bucket FROM postings)
UNION ALL SELECT 'top_companies', LEAST(10, count(DISTINCT company))::BIGINT FROM postings
