, runs AS (SELECT run_id, min(pulled_at) AS pulled_at FROM manifest GROUP BY run_id),
per AS (
  SELECT posting_id, max(pulled_at) AS last_seen, bool_or(pulled_at = (SELECT max(pulled_at) FROM runs)) AS in_latest
  FROM flags WHERE NOT malformed GROUP BY posting_id
)
SELECT posting_id, last_seen, (SELECT count(*) FROM runs r WHERE r.pulled_at > per.last_seen)::BIGINT AS runs_since
FROM per WHERE NOT in_latest
