SELECT p.posting_id, p.title, p.company, p.location, p.salary_min, p.salary_max, p.currency, p.category,
  p.contract_type, p.created_date, p.pulled_at, p.description, p.redirect_url, p.title_bucket, p.city_query, s.skill
FROM stored p LEFT JOIN posting_skills s ON p.posting_id = s.posting_id
