, r AS (
  SELECT s.skill, p.posting_id, CASE WHEN NOT isnan(p.salary_min) THEN p.salary_min END AS lo,
    CASE WHEN NOT isnan(p.salary_max) THEN p.salary_max END AS hi
  FROM (SELECT DISTINCT posting_id, skill FROM posting_skills) s JOIN postings p ON p.posting_id = s.posting_id
)
SELECT skill, count(DISTINCT posting_id)::BIGINT AS postings,
  count(lo)::BIGINT AS min_count, quantile_cont(lo, 0.5) AS min_median, avg(lo) AS min_mean,
  count(hi)::BIGINT AS max_count, quantile_cont(hi, 0.5) AS max_median, avg(hi) AS max_mean
FROM r GROUP BY skill
