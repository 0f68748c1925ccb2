SELECT * EXCLUDE (failed_combinations) FROM run_log
