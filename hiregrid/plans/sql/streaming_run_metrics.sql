, r AS (
  SELECT run_id, min(pulled_at) AS run_timestamp, count(*) AS combos, sum(calls) AS calls,
    count(*) FILTER (WHERE truncated) AS warnings, count(*) FILTER (WHERE failed) AS failed
  FROM manifest GROUP BY run_id
), c AS (
  SELECT run_id, count(*) AS fetched, count(*) FILTER (WHERE status = 'new') AS new,
    count(*) FILTER (WHERE status = 'duplicate') AS duplicate, count(*) FILTER (WHERE status = 'malformed') AS malformed
  FROM landing_status GROUP BY run_id
)
SELECT r.run_id, r.run_timestamp, r.combos::BIGINT AS combinations_queried,
  COALESCE(c.fetched, 0)::BIGINT AS postings_fetched, COALESCE(c.new, 0)::BIGINT AS new_inserts,
  COALESCE(c.duplicate, 0)::BIGINT AS skipped_duplicates,
  (COALESCE(c.malformed, 0) + r.failed)::BIGINT AS malformed_skipped,
  r.calls::BIGINT AS actual_api_calls, r.warnings::BIGINT AS pagination_warnings
FROM r LEFT JOIN c ON r.run_id = c.run_id
