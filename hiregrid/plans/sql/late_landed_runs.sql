, runs AS (SELECT run_id, min(pulled_at) AS pulled_at, min(landed_at) AS landed_at FROM manifest GROUP BY run_id)
SELECT r.run_id, r.pulled_at, r.landed_at, count(*)::BIGINT AS overtaken_by,
  ((epoch_us(r.landed_at) - epoch_us(r.pulled_at)) // 1000000)::BIGINT AS delay
FROM runs r JOIN runs s ON s.pulled_at > r.pulled_at AND s.landed_at < r.landed_at
GROUP BY r.run_id, r.pulled_at, r.landed_at
