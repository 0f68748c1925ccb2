, per AS (
  SELECT p.title_bucket, s.skill, count(DISTINCT s.posting_id)::BIGINT AS postings
  FROM posting_skills s JOIN postings p ON p.posting_id = s.posting_id GROUP BY 1, 2
), b AS (SELECT title_bucket, count(DISTINCT posting_id)::BIGINT AS bucket_postings FROM postings GROUP BY 1)
SELECT per.title_bucket, per.skill, per.postings, b.bucket_postings, per.postings / b.bucket_postings AS share
FROM per JOIN b ON per.title_bucket IS NOT DISTINCT FROM b.title_bucket
