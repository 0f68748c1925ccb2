SELECT * EXCLUDE (failed_combinations) FROM run_log ORDER BY run_timestamp DESC, run_id DESC LIMIT 1
