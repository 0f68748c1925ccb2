SELECT row_number() OVER (ORDER BY postings DESC, company)::INTEGER AS rank, company, postings FROM (
  SELECT company, count(DISTINCT posting_id)::BIGINT AS postings FROM postings WHERE company IS NOT NULL GROUP BY company
) QUALIFY rank <= 10
