SELECT title_bucket, category, contract_type, count(DISTINCT posting_id)::BIGINT AS postings FROM postings GROUP BY 1, 2, 3
