, sk AS (
  SELECT posting_id, string_agg(skill, '|' ORDER BY skill) AS skills
  FROM (SELECT DISTINCT posting_id, skill FROM posting_skills) GROUP BY posting_id
)
SELECT p.posting_id, p.title, p.company, p.location, p.salary_min, p.salary_max, p.currency, p.category,
  p.contract_type, p.created_date, strftime(p.pulled_at, '%Y-%m-%dT%H:%M:%S.%f') || '+00:00' AS pulled_at,
  p.title_bucket, p.city_query, p.redirect_url, sk.skills
FROM stored p LEFT JOIN sk ON p.posting_id = sk.posting_id
ORDER BY p.pulled_at DESC, p.posting_id
