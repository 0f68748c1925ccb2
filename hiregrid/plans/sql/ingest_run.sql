SELECT posting_id, title, company, location, salary_min, salary_max, currency, category, contract_type,
  created_date, pulled_at, description, redirect_url, title_bucket, city_query
FROM winners
WHERE run_id = (SELECT run_id FROM manifest ORDER BY pulled_at DESC, run_id DESC LIMIT 1)
  AND posting_id NOT IN (SELECT posting_id FROM stored)
