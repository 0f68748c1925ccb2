SELECT posting_id, count(*)::BIGINT AS occurrences FROM postings GROUP BY posting_id HAVING count(*) > 1
