SELECT s.posting_id, s.skill, p.title_bucket, p.city_query, p.company, p.salary_min, p.salary_max, p.pulled_at
FROM posting_skills s JOIN stored p ON p.posting_id = s.posting_id
