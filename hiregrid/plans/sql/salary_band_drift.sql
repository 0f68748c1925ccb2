, w AS (
  SELECT title_bucket, city_query, date_trunc('week', pulled_at) AS week, count(DISTINCT posting_id)::BIGINT AS postings,
    count(CASE WHEN NOT isnan(salary_max) THEN salary_max END)::BIGINT AS priced,
    quantile_cont(CASE WHEN NOT isnan(salary_max) THEN salary_max END, 0.25) AS p25,
    quantile_cont(CASE WHEN NOT isnan(salary_max) THEN salary_max END, 0.5) AS p50,
    quantile_cont(CASE WHEN NOT isnan(salary_max) THEN salary_max END, 0.75) AS p75
  FROM stored GROUP BY 1, 2, 3
)
SELECT a.*, a.p50 - b.p50 AS change_p50
FROM w a LEFT JOIN w b ON a.title_bucket IS NOT DISTINCT FROM b.title_bucket
  AND a.city_query IS NOT DISTINCT FROM b.city_query AND b.week = a.week - INTERVAL 7 DAY
