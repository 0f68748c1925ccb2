, old AS (SELECT DISTINCT posting_id, skill FROM posting_skills WHERE posting_id IN (SELECT posting_id FROM postings)),
new AS (SELECT DISTINCT posting_id, skill FROM stored_hits),
b AS (
  SELECT COALESCE(o.skill, n.skill) AS skill, o.posting_id IS NOT NULL AS in_old, n.posting_id IS NOT NULL AS in_new
  FROM old o FULL OUTER JOIN new n ON o.posting_id = n.posting_id AND o.skill = n.skill
)
SELECT skill, count(*) FILTER (WHERE in_old)::BIGINT AS stored, count(*) FILTER (WHERE in_new)::BIGINT AS retagged,
  count(*) FILTER (WHERE in_new AND NOT in_old)::BIGINT AS added, count(*) FILTER (WHERE in_old AND NOT in_new)::BIGINT AS removed,
  skill IN (SELECT skill FROM skill_terms) AS in_dictionary
FROM b GROUP BY skill
