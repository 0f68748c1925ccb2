WITH forms AS (SELECT skill, unnest(forms) AS raw FROM skill_terms),
named AS (SELECT skill, lower(raw) AS form FROM forms WHERE raw IS NOT NULL AND regexp_replace(raw, '[\s\p{Z}]', '', 'g') <> '')
SELECT skill, 'no_forms' AS issue, NULL::VARCHAR AS form FROM skill_terms WHERE forms IS NULL OR len(forms) = 0
UNION
SELECT skill, 'empty_form', lower(raw) FROM forms WHERE raw IS NULL OR regexp_replace(raw, '[\s\p{Z}]', '', 'g') = ''
UNION
SELECT skill, 'repeated_form', form FROM named GROUP BY skill, form HAVING count(*) > 1
UNION
SELECT skill, 'shared_form', form FROM named WHERE form IN (
  SELECT form FROM named GROUP BY form HAVING count(DISTINCT skill) > 1)
