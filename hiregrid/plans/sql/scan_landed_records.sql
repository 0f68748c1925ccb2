SELECT run_id, pulled_at, combo_idx, title_bucket, city_query, page, pos, record FROM arrivals
