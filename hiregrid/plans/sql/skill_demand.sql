SELECT skill, count(DISTINCT posting_id)::BIGINT AS postings FROM posting_skills GROUP BY skill
