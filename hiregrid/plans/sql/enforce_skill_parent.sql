SELECT DISTINCT posting_id, skill FROM posting_skills
WHERE posting_id IN (SELECT posting_id FROM postings)
