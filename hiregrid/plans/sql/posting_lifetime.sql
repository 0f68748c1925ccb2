SELECT posting_id, min(pulled_at) AS first_seen, max(pulled_at) AS last_seen, count(DISTINCT run_id)::BIGINT AS runs,
  count(DISTINCT combo_idx)::BIGINT AS combos,
  (((epoch_us(max(pulled_at)) - epoch_us(min(pulled_at))) // 86400000000) // 7)::BIGINT AS weeks_listed
FROM flags WHERE NOT malformed GROUP BY posting_id
