SELECT a.posting_id, a.run_id, a.pulled_at, a.title_bucket, a.city_query, a.company,
  COALESCE(list(h.skill ORDER BY h.ordinal) FILTER (WHERE h.skill IS NOT NULL), []::VARCHAR[]) AS skills
FROM landing_added a LEFT JOIN landing_hits h ON a.posting_id = h.posting_id
GROUP BY a.posting_id, a.run_id, a.pulled_at, a.title_bucket, a.city_query, a.company
