, w AS (
  SELECT company, date_trunc('week', pulled_at) AS week, count(DISTINCT posting_id)::BIGINT AS postings
  FROM stored WHERE company IS NOT NULL GROUP BY 1, 2
)
SELECT a.company, a.week, a.postings, a.postings - b.postings AS change
FROM w a LEFT JOIN w b ON a.company = b.company AND b.week = a.week - INTERVAL 7 DAY
