SELECT run_id, combo_idx, page, pos, title_bucket, city_query, pulled_at FROM arrivals
