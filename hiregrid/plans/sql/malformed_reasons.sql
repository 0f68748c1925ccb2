SELECT run_id,
  CASE WHEN NOT COALESCE(json_type(j) = 'OBJECT', false) THEN 'bad_record'
       WHEN json_type(j, '$.id') IS NULL THEN 'id_missing'
       WHEN NOT TRUTHY_ID THEN 'id_falsy'
       WHEN json_type(j, '$.title') IS NULL THEN 'title_missing'
       ELSE 'title_falsy' END AS reason,
  count(*)::BIGINT AS records
FROM flags WHERE malformed GROUP BY 1, 2
