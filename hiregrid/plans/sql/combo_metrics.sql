, counts AS (
  SELECT run_id, combo_idx, count(*) AS fetched, count(*) FILTER (WHERE status = 'new') AS new,
    count(*) FILTER (WHERE status = 'duplicate') AS duplicate, count(*) FILTER (WHERE status = 'malformed') AS malformed
  FROM status GROUP BY run_id, combo_idx
)
SELECT m.run_id, m.combo_idx, m.title_bucket, m.city_query,
  COALESCE(c.fetched, 0)::BIGINT AS fetched, COALESCE(c.new, 0)::BIGINT AS new,
  COALESCE(c.duplicate, 0)::BIGINT AS duplicate, COALESCE(c.malformed, 0)::BIGINT AS malformed,
  m.failed, m.truncated
FROM manifest m LEFT JOIN counts c ON m.run_id = c.run_id AND m.combo_idx = c.combo_idx
