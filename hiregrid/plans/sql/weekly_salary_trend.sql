, w AS (
  SELECT title_bucket, date_trunc('week', pulled_at) AS week, count(DISTINCT posting_id)::BIGINT AS postings,
    avg(CASE WHEN NOT isnan(salary_min) THEN salary_min END) AS mean_min,
    avg(CASE WHEN NOT isnan(salary_max) THEN salary_max END) AS mean_max
  FROM stored GROUP BY 1, 2
)
SELECT a.title_bucket, a.week, a.postings, a.mean_min, a.mean_max, a.mean_min - b.mean_min AS change_mean_min
FROM w a LEFT JOIN w b ON a.title_bucket IS NOT DISTINCT FROM b.title_bucket AND b.week = a.week - INTERVAL 7 DAY
