, found AS (SELECT DISTINCT posting_id, title_bucket, city_query FROM flags WHERE NOT malformed),
owners AS (SELECT posting_id, count(*) AS n FROM found GROUP BY posting_id),
finds AS (
  SELECT title_bucket, city_query, count(*) AS postings, count(*) FILTER (WHERE n = 1) AS exclusive
  FROM found JOIN owners USING (posting_id) GROUP BY ALL
),
searches AS (SELECT title_bucket, city_query, sum(calls) AS calls FROM manifest GROUP BY ALL)
SELECT title_bucket, city_query, coalesce(postings, 0)::BIGINT AS postings, coalesce(exclusive, 0)::BIGINT AS exclusive,
  calls::BIGINT AS calls, CASE WHEN calls > 0 THEN coalesce(exclusive, 0) / calls END AS exclusive_per_call
FROM searches LEFT JOIN finds USING (title_bucket, city_query)
