, w AS (
  SELECT posting_id, title_bucket AS winner_bucket, city_query AS winner_city FROM (
    SELECT *, row_number() OVER (PARTITION BY posting_id ORDER BY pulled_at, combo_idx, page, pos, run_id) AS rn
    FROM flags WHERE NOT malformed) WHERE rn = 1
), g AS (
  SELECT posting_id, list_sort(list(DISTINCT title_bucket)) AS buckets, list_sort(list(DISTINCT city_query)) AS cities
  FROM flags WHERE NOT malformed GROUP BY posting_id
)
SELECT g.posting_id, g.buckets, g.cities, w.winner_bucket, w.winner_city
FROM g JOIN w ON g.posting_id = w.posting_id WHERE len(g.buckets) >= 2 OR len(g.cities) >= 2
