, s AS (
  SELECT city_query, CASE WHEN NOT isnan(salary_min) THEN salary_min END AS lo,
    CASE WHEN NOT isnan(salary_max) THEN salary_max END AS hi FROM postings
)
SELECT city_query,
  count(lo)::BIGINT AS min_count, min(lo) AS min_lo, quantile_cont(lo, 0.25) AS min_p25,
  quantile_cont(lo, 0.5) AS min_p50, quantile_cont(lo, 0.75) AS min_p75, avg(lo) AS min_mean, max(lo) AS min_hi,
  count(hi)::BIGINT AS max_count, min(hi) AS max_lo, quantile_cont(hi, 0.25) AS max_p25,
  quantile_cont(hi, 0.5) AS max_p50, quantile_cont(hi, 0.75) AS max_p75, avg(hi) AS max_mean, max(hi) AS max_hi
FROM s GROUP BY city_query
