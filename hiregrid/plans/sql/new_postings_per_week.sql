, tbl AS (
  SELECT posting_id, pulled_at, title_bucket, city_query, 0 AS src, NULL::BIGINT AS combo_idx, NULL::INTEGER AS page, NULL::INTEGER AS pos FROM stored
  UNION ALL
  SELECT posting_id, pulled_at, title_bucket, city_query, 1, combo_idx, page, pos FROM winners
  WHERE posting_id NOT IN (SELECT posting_id FROM stored)
), firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY posting_id ORDER BY pulled_at, src, combo_idx NULLS FIRST,
    page NULLS FIRST, pos NULLS FIRST, title_bucket NULLS FIRST, city_query NULLS FIRST) AS rn FROM tbl) WHERE rn = 1
)
SELECT date_trunc('week', pulled_at) AS week, title_bucket, city_query, count(*)::BIGINT AS postings
FROM firsts GROUP BY 1, 2, 3
