"""DuckDB statements that state what each query returns.

They run over the same tables, registered as views under their own names,
and are used by the test-suite to check the Spark queries.  Each query's
statement lives in ``sql/<query>.sql``; statements that work on arrivals or
postings start from the shared common-table expressions below, which state
the landing rules (page cap, required fields, loose JSON types) once.
"""

from __future__ import annotations

from importlib import resources


def _truthy(path: str) -> str:
    t = f"json_type(j, '{path}')"
    return (f"(CASE WHEN {t} = 'VARCHAR' THEN json_extract_string(j, '{path}') <> '' "
            f"WHEN {t} = 'BOOLEAN' THEN json_extract_string(j, '{path}') = 'true' "
            f"WHEN {t} = 'OBJECT' THEN json_extract(j, '{path}')::VARCHAR <> '{{}}' "
            f"WHEN {t} = 'ARRAY' THEN json_extract(j, '{path}')::VARCHAR <> '[]' "
            f"WHEN {t} IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') "
            f"THEN json_extract(j, '{path}')::DOUBLE <> 0 "
            f"ELSE false END)")


def _id_text(path: str) -> str:
    t = f"json_type(j, '{path}')"
    return (f"(CASE WHEN {t} = 'VARCHAR' THEN json_extract_string(j, '{path}') "
            f"WHEN {t} IN ('BIGINT', 'UBIGINT', 'HUGEINT') THEN json_extract_string(j, '{path}') "
            f"WHEN {t} = 'BOOLEAN' THEN CASE WHEN json_extract_string(j, '{path}') = 'true' "
            f"THEN 'True' ELSE 'False' END "
            f"WHEN {t} IS NULL OR {t} = 'NULL' THEN NULL "
            f"ELSE json_extract(j, '{path}')::VARCHAR END)")


def _string(path: str) -> str:
    return (f"(CASE WHEN json_type(j, '{path}') = 'VARCHAR' "
            f"THEN json_extract_string(j, '{path}') END)")


def _text_or_json(path: str) -> str:
    return (f"(CASE WHEN json_type(j, '{path}') = 'VARCHAR' "
            f"THEN json_extract_string(j, '{path}') ELSE json_extract(j, '{path}')::VARCHAR END)")


def _number(path: str) -> str:
    t = f"json_type(j, '{path}')"
    raw = (f"(CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') "
           f"THEN json_extract(j, '{path}')::DOUBLE "
           f"WHEN {t} = 'VARCHAR' THEN TRY_CAST(json_extract_string(j, '{path}') AS DOUBLE) END)")
    return f"(CASE WHEN isfinite({raw}) THEN {raw} END)"


# Common table expressions shared by the statements:
#   manifest  search_requests with calls / kept pages / truncation, UTC times
#   arrivals  one row per kept landed slot (page copies removed)
#   flags     arrivals with posting_id and the malformed flag
#   norm      valid arrivals with the fifteen posting columns
#   winners   first valid arrival of each posting_id across all runs
#   stored    postings with UTC pulled_at
#   status    every arrival labelled malformed / new / duplicate
#   run_log   one run-log row per run
#   landing_* the same, with runs applied in landing order (landed_at, pulled_at)
#   pats, stored_hits, winner_hits   dictionary forms and their matches
PRELUDE = f"""
WITH manifest AS (
  SELECT * REPLACE (pulled_at AT TIME ZONE 'UTC' AS pulled_at, landed_at AT TIME ZONE 'UTC' AS landed_at),
    CASE WHEN failed THEN 0 ELSE LEAST(2, GREATEST(1, CEIL(COALESCE(total_count, 0) / 50.0)))::INTEGER END AS calls,
    (NOT failed) AND COALESCE(total_count, 0) > 100 AS truncated
  FROM search_requests
),
arrivals AS (
  SELECT DISTINCT l.run_id, m.pulled_at, l.combo_idx, m.title_bucket, m.city_query, l.page, l.pos, l.record
  FROM landed_records l JOIN manifest m ON l.run_id = m.run_id AND l.combo_idx = m.combo_idx
  WHERE l.page >= 1 AND l.page <= m.calls
),
parsed AS (
  SELECT *, CASE WHEN json_valid(record) THEN record::JSON END AS j FROM arrivals
),
flagged AS (
  SELECT *, COALESCE(json_type(j) = 'OBJECT', false) AND {_truthy('$.id')} AND {_truthy('$.title')} AS ok
  FROM parsed
),
flags AS (
  SELECT run_id, pulled_at, combo_idx, title_bucket, city_query, page, pos, record,
    CASE WHEN ok THEN {_id_text('$.id')} END AS posting_id, NOT ok AS malformed, j
  FROM flagged
),
norm AS (
  SELECT run_id, combo_idx, page, pos, posting_id,
    {_text_or_json('$.title')} AS title,
    {_string('$.company.display_name')} AS company,
    {_string('$.location.display_name')} AS location,
    {_number('$.salary_min')} AS salary_min,
    {_number('$.salary_max')} AS salary_max,
    'INR' AS currency,
    {_string('$.category.label')} AS category,
    {_string('$.contract_type')} AS contract_type,
    {_string('$.created')} AS created_date,
    pulled_at,
    {_string('$.description')} AS description,
    {_string('$.redirect_url')} AS redirect_url,
    title_bucket, city_query
  FROM flags WHERE NOT malformed
),
winners AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY posting_id ORDER BY pulled_at, combo_idx, page, pos, run_id) AS rn
    FROM norm) WHERE rn = 1
),
stored AS (
  SELECT * REPLACE (pulled_at AT TIME ZONE 'UTC' AS pulled_at) FROM postings
),
pats AS (
  SELECT skill, ordinal, FORM_PATTERN AS pat
  FROM (SELECT skill, ordinal, unnest(forms) AS form FROM skill_terms)
  WHERE form IS NOT NULL AND trim(form) <> ''
),
stored_hits AS (
  SELECT DISTINCT posting_id, skill, ordinal FROM (
    SELECT s.posting_id, p.skill, p.ordinal, PIECES_AND_HITS
    FROM (SELECT posting_id, SEARCH_TEXT AS text FROM postings) s
    JOIN pats p ON regexp_matches(s.text, p.pat)
  ) WHERE BOUNDED_HIT
),
winner_hits AS (
  SELECT DISTINCT posting_id, skill, ordinal FROM (
    SELECT w.posting_id, p.skill, p.ordinal, PIECES_AND_HITS
    FROM (SELECT posting_id, SEARCH_TEXT AS text FROM winners) w
    JOIN pats p ON regexp_matches(w.text, p.pat)
  ) WHERE BOUNDED_HIT
),
status AS (
  SELECT f.run_id, f.pulled_at, f.combo_idx, f.page, f.pos, f.posting_id, f.malformed,
    CASE WHEN f.malformed THEN 'malformed'
         WHEN w.posting_id IS NOT NULL AND w.posting_id NOT IN (SELECT posting_id FROM stored) THEN 'new'
         ELSE 'duplicate' END AS status
  FROM flags f LEFT JOIN winners w
    ON f.run_id = w.run_id AND f.combo_idx = w.combo_idx AND f.page = w.page AND f.pos = w.pos
),
landing_winners AS (
  SELECT * EXCLUDE (rn, landed_at) FROM (
    SELECT n.*, m.landed_at, row_number() OVER (PARTITION BY n.posting_id
      ORDER BY m.landed_at, n.pulled_at, n.combo_idx, n.page, n.pos, n.run_id) AS rn
    FROM norm n JOIN (SELECT run_id, min(landed_at) AS landed_at FROM manifest GROUP BY run_id) m
      ON n.run_id = m.run_id) WHERE rn = 1
),
landing_added AS (
  SELECT * FROM landing_winners WHERE posting_id NOT IN (SELECT posting_id FROM stored)
),
landing_hits AS (
  SELECT DISTINCT posting_id, skill, ordinal FROM (
    SELECT w.posting_id, p.skill, p.ordinal, PIECES_AND_HITS
    FROM (SELECT posting_id, SEARCH_TEXT AS text FROM landing_added) w
    JOIN pats p ON regexp_matches(w.text, p.pat)
  ) WHERE BOUNDED_HIT
),
landing_status AS (
  SELECT f.run_id, f.pulled_at, f.combo_idx, f.page, f.pos, f.posting_id, f.malformed,
    CASE WHEN f.malformed THEN 'malformed' WHEN a.posting_id IS NOT NULL THEN 'new' ELSE 'duplicate' END AS status
  FROM flags f LEFT JOIN landing_added a
    ON f.run_id = a.run_id AND f.combo_idx = a.combo_idx AND f.page = a.page AND f.pos = a.pos
),
run_log AS (
  SELECT r.run_id, r.run_timestamp, r.combos::BIGINT AS combinations_queried,
    COALESCE(c.fetched, 0)::BIGINT AS postings_fetched, COALESCE(c.new, 0)::BIGINT AS new_inserts,
    COALESCE(c.duplicate, 0)::BIGINT AS skipped_duplicates,
    (COALESCE(c.malformed, 0) + r.failed)::BIGINT AS malformed_skipped,
    r.calls::BIGINT AS actual_api_calls, r.warnings::BIGINT AS pagination_warnings,
    r.failed::BIGINT AS failed_combinations
  FROM (SELECT run_id, min(pulled_at) AS run_timestamp, count(*) AS combos, sum(calls) AS calls,
          count(*) FILTER (WHERE truncated) AS warnings, count(*) FILTER (WHERE failed) AS failed
        FROM manifest GROUP BY run_id) r
  LEFT JOIN (SELECT run_id, count(*) AS fetched, count(*) FILTER (WHERE status = 'new') AS new,
               count(*) FILTER (WHERE status = 'duplicate') AS duplicate,
               count(*) FILTER (WHERE status = 'malformed') AS malformed
             FROM status GROUP BY run_id) c ON r.run_id = c.run_id
)
"""

# A form as an RE2 pattern: punctuation escaped, each space standing for any
# run of white space.  RE2 has no look-around and compiles negated Unicode
# classes slowly, so word boundaries are checked afterwards: the text is
# split around each occurrence and the characters on either side are tested
# with one constant pattern.
_FORM_PATTERN = (
    r"""'(?i)' || replace(regexp_replace(form, '([^\p{L}\p{N}_ ])', '\\\1', 'g'), """
    r"""' ', '[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]*')"""
)
_PIECES_AND_HITS = "regexp_split_to_array(text, pat) AS pieces, regexp_extract_all(text, pat) AS hits"
_WORD = r"'[\p{L}\p{N}_]'"
_BOUNDED_HIT = (
    "list_bool_or(list_transform(range(1, len(pieces)), lambda i: "
    f"(CASE WHEN pieces[i] <> '' THEN NOT regexp_matches(right(pieces[i], 1), {_WORD}) "
    f"WHEN i = 1 THEN true ELSE NOT regexp_matches(right(hits[i - 1], 1), {_WORD}) END) AND "
    f"(CASE WHEN pieces[i + 1] <> '' THEN NOT regexp_matches(left(pieces[i + 1], 1), {_WORD}) "
    f"WHEN i + 1 = len(pieces) THEN true ELSE NOT regexp_matches(left(hits[i + 1], 1), {_WORD}) END)))"
)
_SEARCH_TEXT = ("(CASE WHEN nullif(title, '') IS NULL AND nullif(description, '') IS NULL THEN NULL "
                "ELSE concat_ws(' ', nullif(title, ''), nullif(description, '')) END)")
PRELUDE = (PRELUDE.replace("FORM_PATTERN", _FORM_PATTERN).replace("PIECES_AND_HITS", _PIECES_AND_HITS)
           .replace("BOUNDED_HIT", _BOUNDED_HIT).replace("SEARCH_TEXT", _SEARCH_TEXT))


def statement(name: str) -> str:
    """The DuckDB statement for query ``name``; the shared CTEs are put in
    front when the statement continues them (it starts with a comma)."""
    text = resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()
    body = "\n".join(line for line in text.splitlines() if not line.startswith("--"))
    body = body.replace("TRUTHY_ID", _truthy("$.id"))
    if body.lstrip().startswith(","):
        return PRELUDE + body
    if body.lstrip().upper().startswith("SELECT"):
        return PRELUDE + body
    return body


def available() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
