, w AS (
  SELECT skill, week, postings, row_number() OVER (PARTITION BY week ORDER BY postings DESC, skill)::INTEGER AS rank
  FROM (SELECT s.skill, date_trunc('week', p.pulled_at) AS week, count(DISTINCT s.posting_id)::BIGINT AS postings
        FROM posting_skills s JOIN stored p ON p.posting_id = s.posting_id GROUP BY 1, 2)
)
SELECT a.skill, a.week, a.postings, a.rank, b.rank AS prev_rank, (b.rank - a.rank)::INTEGER AS rank_change
FROM w a LEFT JOIN w b ON a.skill = b.skill AND b.week = a.week - INTERVAL 7 DAY
