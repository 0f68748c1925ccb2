, held AS (
  SELECT DISTINCT p.posting_id, date_trunc('week', p.pulled_at) AS week, s.skill
  FROM stored p JOIN posting_skills s ON p.posting_id = s.posting_id WHERE p.pulled_at IS NOT NULL
), weekly AS (
  SELECT a.skill AS skill_a, b.skill AS skill_b, a.week, count(*)::BIGINT AS postings
  FROM held a JOIN held b ON a.posting_id = b.posting_id AND a.week = b.week AND a.skill < b.skill GROUP BY ALL
)
SELECT w.skill_a, w.skill_b, w.week, w.postings, w.postings - p.postings AS change
FROM weekly w LEFT JOIN weekly p ON p.skill_a = w.skill_a AND p.skill_b = w.skill_b AND p.week = w.week - INTERVAL 7 DAY
