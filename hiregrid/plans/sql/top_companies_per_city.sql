SELECT city_query, row_number() OVER (PARTITION BY city_query ORDER BY postings DESC, company)::INTEGER AS rank, company, postings FROM (
  SELECT city_query, company, count(DISTINCT posting_id)::BIGINT AS postings FROM postings
  WHERE company IS NOT NULL GROUP BY city_query, company
) QUALIFY rank <= 10
