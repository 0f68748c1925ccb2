, held AS (SELECT DISTINCT posting_id, skill FROM posting_skills WHERE posting_id IN (SELECT posting_id FROM postings)),
n AS (SELECT skill, count(*) AS n FROM held GROUP BY skill),
tot AS (SELECT count(DISTINCT posting_id) AS t FROM held)
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*)::BIGINT AS postings,
  count(*) * (SELECT t FROM tot) / (min(na.n) * min(nb.n))::DOUBLE AS lift
FROM held a JOIN held b ON a.posting_id = b.posting_id AND a.skill < b.skill
JOIN n na ON na.skill = a.skill JOIN n nb ON nb.skill = b.skill
GROUP BY a.skill, b.skill
