SELECT posting_id, salary_min, salary_max, title_bucket, city_query FROM postings
WHERE salary_min IS NOT NULL AND salary_max IS NOT NULL AND NOT isnan(salary_min) AND NOT isnan(salary_max)
  AND salary_min > salary_max
