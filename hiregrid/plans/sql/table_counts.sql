SELECT (SELECT count(*) FROM postings)::BIGINT AS postings, (SELECT count(*) FROM posting_skills)::BIGINT AS pairs,
  (SELECT count(DISTINCT skill) FROM posting_skills)::BIGINT AS skills
