, latest AS (SELECT run_id FROM manifest ORDER BY pulled_at DESC, run_id DESC LIMIT 1),
copy AS (SELECT * FROM flags WHERE run_id = (SELECT run_id FROM latest)),
fresh AS (
  SELECT DISTINCT posting_id FROM copy WHERE NOT malformed
    AND posting_id NOT IN (SELECT posting_id FROM stored)
    AND posting_id NOT IN (SELECT posting_id FROM flags WHERE NOT malformed)
)
SELECT count(*)::BIGINT AS fetched, (SELECT count(*) FROM fresh)::BIGINT AS new,
  (count(*) - count(*) FILTER (WHERE malformed) - (SELECT count(*) FROM fresh))::BIGINT AS duplicate,
  (count(*) FILTER (WHERE malformed)
   + (SELECT count(*) FROM manifest WHERE failed AND run_id = (SELECT run_id FROM latest)))::BIGINT AS malformed
FROM copy
