SELECT DISTINCT h.posting_id, h.skill FROM winner_hits h
WHERE h.posting_id NOT IN (SELECT posting_id FROM stored)
  AND NOT EXISTS (SELECT 1 FROM posting_skills s WHERE s.posting_id = h.posting_id AND s.skill = h.skill)
