SELECT posting_id, skill, count(*)::BIGINT AS rows FROM posting_skills
WHERE posting_id NOT IN (SELECT posting_id FROM postings)
GROUP BY posting_id, skill
