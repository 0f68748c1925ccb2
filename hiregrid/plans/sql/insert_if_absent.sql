SELECT posting_id, title, company, location, salary_min, salary_max, currency, category, contract_type,
  created_date, pulled_at, description, redirect_url, title_bucket, city_query FROM stored
UNION ALL
SELECT posting_id, title, company, location, salary_min, salary_max, currency, category, contract_type,
  created_date, pulled_at, description, redirect_url, title_bucket, city_query
FROM winners WHERE posting_id NOT IN (SELECT posting_id FROM stored)
