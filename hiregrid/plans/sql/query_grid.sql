SELECT title_bucket, city_query, min(title_rank) AS title_rank, min(city_rank) AS city_rank,
  min(combo_idx) AS combo_idx,
  row_number() OVER (ORDER BY min(title_rank), min(city_rank), min(combo_idx), title_bucket, city_query)::BIGINT AS priority,
  count(DISTINCT run_id)::BIGINT AS runs
FROM manifest GROUP BY title_bucket, city_query
