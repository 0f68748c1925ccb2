SELECT i.posting_id,
  COALESCE(list(h.skill ORDER BY h.ordinal) FILTER (WHERE h.skill IS NOT NULL), []::VARCHAR[]) AS skills
FROM (SELECT DISTINCT posting_id FROM postings) i
LEFT JOIN stored_hits h ON i.posting_id = h.posting_id
GROUP BY i.posting_id
