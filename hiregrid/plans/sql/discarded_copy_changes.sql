, r AS (
  SELECT n.*, w.run_id AS w_run, w.combo_idx AS w_combo, w.page AS w_page, w.pos AS w_pos,
    w.salary_min AS w_salary_min, w.salary_max AS w_salary_max, w.title AS w_title, w.description AS w_description
  FROM norm n JOIN winners w ON n.posting_id = w.posting_id
  WHERE NOT (n.run_id = w.run_id AND n.combo_idx = w.combo_idx AND n.page = w.page AND n.pos = w.pos)
), c AS (
  SELECT run_id, combo_idx, page, pos, posting_id, list_filter([
    CASE WHEN salary_min IS DISTINCT FROM w_salary_min THEN 'salary_min' END,
    CASE WHEN salary_max IS DISTINCT FROM w_salary_max THEN 'salary_max' END,
    CASE WHEN title IS DISTINCT FROM w_title THEN 'title' END,
    CASE WHEN description IS DISTINCT FROM w_description THEN 'description' END], lambda x: x IS NOT NULL) AS changed
  FROM r
)
SELECT * FROM c WHERE len(changed) > 0
