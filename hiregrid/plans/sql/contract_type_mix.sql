SELECT title_bucket, city_query, contract_type, count(DISTINCT posting_id)::BIGINT AS postings,
  avg(CASE WHEN NOT isnan(salary_max) THEN salary_max END) AS mean_max
FROM postings GROUP BY 1, 2, 3
