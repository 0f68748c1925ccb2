SELECT title_bucket, count(DISTINCT posting_id)::BIGINT AS postings,
  count(DISTINCT posting_id) / (SELECT count(DISTINCT posting_id) FROM postings) AS share
FROM postings GROUP BY title_bucket
