, added AS (SELECT posting_id, run_id FROM winners WHERE posting_id NOT IN (SELECT posting_id FROM stored)),
per_run AS (SELECT run_id, count(*) AS n FROM added GROUP BY run_id),
hits AS (SELECT DISTINCT posting_id, skill FROM winner_hits)
SELECT a.run_id, h.skill, count(*)::BIGINT AS postings, min(r.n)::BIGINT AS run_postings, count(*) / min(r.n) AS share
FROM added a JOIN hits h ON a.posting_id = h.posting_id JOIN per_run r ON r.run_id = a.run_id
GROUP BY a.run_id, h.skill
