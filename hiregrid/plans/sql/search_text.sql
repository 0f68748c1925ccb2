SELECT posting_id,
  CASE WHEN nullif(title, '') IS NULL AND nullif(description, '') IS NULL THEN NULL
       ELSE concat_ws(' ', nullif(title, ''), nullif(description, '')) END AS text
FROM postings
