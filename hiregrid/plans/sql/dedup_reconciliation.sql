, added AS (SELECT posting_id, run_id, pulled_at FROM winners WHERE posting_id NOT IN (SELECT posting_id FROM stored)),
per AS (SELECT run_id, count(*) AS n FROM added GROUP BY run_id),
sized AS (
  SELECT r.run_id, r.run_timestamp, r.new_inserts, COALESCE(p.n, 0) AS n,
    (SELECT count(*) FROM postings) + sum(COALESCE(p.n, 0)) OVER (ORDER BY r.run_timestamp, r.run_id) AS rows_after
  FROM run_log r LEFT JOIN per p ON r.run_id = p.run_id
),
pending AS (
  SELECT f.run_id, count(DISTINCT f.posting_id) AS k
  FROM flags f LEFT JOIN added a ON a.posting_id = f.posting_id
  WHERE NOT f.malformed AND f.posting_id NOT IN (SELECT posting_id FROM stored)
    AND (a.pulled_at IS NULL OR a.pulled_at > f.pulled_at)
  GROUP BY f.run_id
)
SELECT s.run_id, (s.rows_after - s.n)::BIGINT AS rows_before, s.rows_after::BIGINT AS rows_after, s.new_inserts,
  s.n = s.new_inserts AS balanced, COALESCE(p.k, 0)::BIGINT AS replay_adds
FROM sized s LEFT JOIN pending p ON s.run_id = p.run_id
