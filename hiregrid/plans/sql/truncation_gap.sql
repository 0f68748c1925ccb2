, fetched AS (SELECT run_id, combo_idx, count(*) AS n FROM arrivals GROUP BY run_id, combo_idx)
SELECT m.run_id, m.combo_idx, m.total_count, COALESCE(f.n, 0)::BIGINT AS fetched,
  GREATEST(m.total_count - COALESCE(f.n, 0), 0)::BIGINT AS missed,
  GREATEST(m.total_count - COALESCE(f.n, 0), 0) / m.total_count AS missed_share
FROM manifest m LEFT JOIN fetched f ON m.run_id = f.run_id AND m.combo_idx = f.combo_idx
WHERE NOT m.failed AND m.total_count > 100
