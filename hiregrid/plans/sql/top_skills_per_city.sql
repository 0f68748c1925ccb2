, per AS (
  SELECT p.city_query, s.skill, count(DISTINCT s.posting_id)::BIGINT AS postings
  FROM posting_skills s JOIN postings p ON p.posting_id = s.posting_id GROUP BY 1, 2
)
SELECT city_query, row_number() OVER (PARTITION BY city_query ORDER BY postings DESC, skill)::INTEGER AS rank, skill, postings
FROM per QUALIFY rank <= 10
