, w AS (
  SELECT s.skill, date_trunc('week', p.pulled_at) AS week, count(DISTINCT s.posting_id)::BIGINT AS postings
  FROM posting_skills s JOIN stored p ON p.posting_id = s.posting_id GROUP BY 1, 2
)
SELECT a.skill, a.week, a.postings, a.postings - b.postings AS change,
  (SELECT count(DISTINCT pulled_at) FROM postings) >= 4 AS mature
FROM w a LEFT JOIN w b ON a.skill = b.skill AND b.week = a.week - INTERVAL 7 DAY
