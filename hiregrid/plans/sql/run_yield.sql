SELECT run_id, run_timestamp, actual_api_calls, postings_fetched, new_inserts,
  CASE WHEN actual_api_calls > 0 THEN new_inserts / actual_api_calls END AS new_per_call,
  CASE WHEN postings_fetched > 0 THEN skipped_duplicates / postings_fetched END AS duplicate_share
FROM run_log
