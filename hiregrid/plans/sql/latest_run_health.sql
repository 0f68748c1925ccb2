, last AS (SELECT * FROM run_log ORDER BY run_timestamp DESC, run_id DESC LIMIT 1)
SELECT CASE WHEN count(*) = 0 THEN 'INFO' WHEN max(malformed_skipped) > 0 THEN 'WARN' ELSE 'PASS' END AS status,
  max(malformed_skipped) AS malformed, max(actual_api_calls) AS calls, max(pagination_warnings) AS warnings
FROM last
