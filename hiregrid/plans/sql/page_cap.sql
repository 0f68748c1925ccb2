SELECT run_id, combo_idx, calls, calls AS kept_pages, truncated FROM manifest
