, paid AS (SELECT posting_id, title_bucket, salary_max AS pay FROM postings WHERE salary_max IS NOT NULL AND NOT isnan(salary_max)),
sk AS (SELECT DISTINCT posting_id, skill FROM posting_skills),
combos AS (SELECT DISTINCT p.title_bucket, s.skill FROM paid p JOIN sk s ON p.posting_id = s.posting_id),
agg AS (
  SELECT c.title_bucket, c.skill,
    count(*) FILTER (WHERE s.posting_id IS NOT NULL)::BIGINT AS with_n,
    avg(p.pay) FILTER (WHERE s.posting_id IS NOT NULL) AS with_mean,
    count(*) FILTER (WHERE s.posting_id IS NULL)::BIGINT AS without_n,
    avg(p.pay) FILTER (WHERE s.posting_id IS NULL) AS without_mean
  FROM combos c JOIN paid p ON p.title_bucket IS NOT DISTINCT FROM c.title_bucket
  LEFT JOIN sk s ON s.posting_id = p.posting_id AND s.skill = c.skill
  GROUP BY c.title_bucket, c.skill
)
SELECT *, CASE WHEN without_mean IS NOT NULL AND without_mean <> 0 THEN with_mean / without_mean - 1 END AS premium FROM agg
