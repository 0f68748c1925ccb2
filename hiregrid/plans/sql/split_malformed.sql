SELECT run_id, combo_idx, page, pos, posting_id, malformed FROM flags
