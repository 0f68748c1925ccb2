"""Skill dictionary matching.

A dictionary is a small table of (skill, ordinal, forms).  A form occurs in a
text when the text holds it ignoring letter case, with each single space of
the form standing for zero or more white-space characters (Unicode, the
no-break space included), all other characters literal, and the occurrence
neither preceded nor followed by a letter, digit or underscore.

The dictionary is compiled once on the driver into literal ``rlike``
patterns, one per skill, so each pattern is compiled once per task and the
matching stays inside whole-stage code generation.  Matches are carried as
bit masks (one bit per skill), which OR together cheaply when several rows
of one posting are combined and turn back into a name array in dictionary
order.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Characters that count as white space between the words of a form: Java's
# \s, every Unicode separator (no-break space included), the information
# separators and next-line.
WHITESPACE_CLASS = r"[\s\p{Z}\x1c-\x1f\x85]"
WORD_CHAR_CLASS = r"[\p{L}\p{N}_]"
BITS_PER_MASK = 63


@dataclass(frozen=True)
class SkillEntry:
    skill: str
    ordinal: int
    forms: tuple[str, ...]
    # A regular expression that takes the place of the forms.
    pattern: str | None = None


def _escape_char(ch: str) -> str:
    if ch.isalnum() or ch == "_":
        return ch
    return "\\x{%x}" % ord(ch)


def form_regex(form: str, whitespace: str = WHITESPACE_CLASS) -> str | None:
    """Regex body for one form, or None for a blank form (it cannot match)."""
    if form is None or not form.strip():
        return None
    pieces = ["".join(_escape_char(c) for c in piece) for piece in form.split(" ")]
    return (whitespace + "*").join(pieces)


def skill_pattern(forms: tuple[str, ...]) -> str | None:
    """One case-insensitive, Unicode-aware pattern for all forms of a skill."""
    bodies = [b for b in (form_regex(f) for f in forms) if b]
    if not bodies:
        return None
    return ("(?iu)(?<!" + WORD_CHAR_CLASS + ")(?:" + "|".join(bodies) + ")(?!"
            + WORD_CHAR_CLASS + ")")


# The letter R as a skill: before a word such as "programming", a comma or "and".
R_IN_CONTEXT = (f"(?<!{WORD_CHAR_CLASS})r(?!{WORD_CHAR_CLASS})(?={WHITESPACE_CLASS}+(programming|language|studio|package|script)"
                f"|{WHITESPACE_CLASS}*,|{WHITESPACE_CLASS}+and(?!{WORD_CHAR_CLASS}))")


def entry_pattern(entry: SkillEntry) -> str | None:
    """The case-insensitive pattern that finds a skill: its own or that of its forms."""
    return skill_pattern(entry.forms) if entry.pattern is None else "(?iu)" + entry.pattern


def with_patterns(spark: SparkSession, entries: list[SkillEntry], patterns: dict[str, str]) -> list[SkillEntry]:
    """The dictionary with a regular expression for each skill in ``patterns``,
    in place of its forms or as a new skill at the end.  An invalid expression
    raises a ValueError, before anything is tagged with it."""
    for skill, pattern in patterns.items():
        try:
            # Compiled by the engine that will search with it, whose syntax differs from Python's.
            spark.range(1).select(F.lit("").rlike("(?iu)" + pattern)).collect()
        except Exception as error:
            raise ValueError(f"the pattern of {skill!r} is not a regular expression: {pattern}") from error
    last = max((e.ordinal for e in entries), default=0)
    new = [SkillEntry(skill, last + 1 + i, ()) for i, skill in enumerate(s for s in patterns if s not in {e.skill for e in entries})]
    return [replace(e, forms=(), pattern=patterns[e.skill]) if e.skill in patterns else e for e in entries + new]


def load_dictionary(skill_terms: DataFrame) -> list[SkillEntry]:
    """Collect a skill dictionary (a bounded configuration table) in ordinal order."""
    rows = (skill_terms.select("skill", "ordinal", "forms")
            .orderBy("ordinal", "skill").collect())
    entries: list[SkillEntry] = []
    seen: set[str] = set()
    for row in rows:
        if row["skill"] is None or row["skill"] in seen:
            continue
        seen.add(row["skill"])
        entries.append(SkillEntry(row["skill"], int(row["ordinal"] or 0),
                                  tuple(f for f in (row["forms"] or []) if f is not None)))
    return entries


def search_text(title: Column, description: Column) -> Column:
    """Title and description joined by one space, skipping NULL or empty
    parts; NULL when both are skipped.  Parts are not trimmed."""
    t = F.nullif(title, F.lit(""))
    d = F.nullif(description, F.lit(""))
    return F.when(t.isNull() & d.isNull(), F.lit(None).cast("string")).otherwise(F.concat_ws(" ", t, d))


# Case folding for the literal prefilter: ASCII capitals, plus the four
# letters whose case mapping lands on an ASCII letter (long s, dotless i,
# dotted capital I, Kelvin sign).  No other character matches an ASCII
# letter under case-insensitive Unicode matching.
FOLD_FROM = "ABCDEFGHIJKLMNOPQRSTUVWXYZ\u017f\u0131\u0130\u212a"
FOLD_TO = "abcdefghijklmnopqrstuvwxyzsiik"


def folded_text(text: Column) -> Column:
    """``text`` with ASCII letters (and their non-ASCII case variants) in
    lower case, for the literal prefilter."""
    return F.translate(text, FOLD_FROM, FOLD_TO)


def _ascii_pieces(form: str) -> list[str] | None:
    pieces = [p.lower() for p in form.split(" ") if p]
    if not pieces or not all(p.isascii() for p in pieces):
        return None
    return pieces


def literal_prefilter(folded: Column, forms: tuple[str, ...]) -> Column | None:
    """A cheap test that is true whenever a form can occur: every space-free
    piece of some form is a substring of the folded text.  None when a form
    has non-ASCII characters (no exact cheap test; the regex alone decides)."""
    tests = []
    for form in forms:
        if form is None or not form.strip():
            continue
        pieces = _ascii_pieces(form)
        if pieces is None:
            return None
        test = folded.contains(pieces[0])
        for piece in pieces[1:]:
            test = test & folded.contains(piece)
        tests.append(test)
    if not tests:
        return None
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


def _occurs(text: Column, folded: Column | None, entry: SkillEntry, pattern: str) -> Column:
    hit = text.rlike(pattern)
    if folded is None:
        return hit
    pre = literal_prefilter(folded, entry.forms)
    return hit if pre is None else (pre & hit)


def mask_names(entries: list[SkillEntry]) -> list[str]:
    return ["_skill_mask_%d" % i for i in range((len(entries) + BITS_PER_MASK - 1) // BITS_PER_MASK or 1)]


def skill_masks(text: Column, entries: list[SkillEntry], folded: Column | None = None) -> list[Column]:
    """One BIGINT bit mask per 63 skills: bit j of mask i is set when skill
    number ``63*i + j`` (in dictionary order) occurs in ``text``.  With
    ``folded`` (:func:`folded_text` of the same text) each regex runs only
    when the literal prefilter passes."""
    masks = []
    for i, name in enumerate(mask_names(entries)):
        expr = F.lit(0).cast("bigint")
        for j, entry in enumerate(entries[i * BITS_PER_MASK:(i + 1) * BITS_PER_MASK]):
            pattern = entry_pattern(entry)
            if pattern is None:
                continue
            expr = expr + F.when(_occurs(text, folded, entry, pattern), F.lit(1 << j)).otherwise(
                F.lit(0)).cast("bigint")
        masks.append(expr.alias(name))
    return masks


def masks_to_skills(mask_cols: list[Column], entries: list[SkillEntry]) -> Column:
    """Array of the skill names whose bits are set, in dictionary order."""
    items = []
    for i, mask in enumerate(mask_cols):
        for j, entry in enumerate(entries[i * BITS_PER_MASK:(i + 1) * BITS_PER_MASK]):
            items.append(F.when(mask.bitwiseAND(F.lit(1 << j)) != 0, F.lit(entry.skill)))
    if not items:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*items))


def skills_of(text: Column, entries: list[SkillEntry], prefilter: bool = True) -> Column:
    """Skills whose forms occur in ``text``, in dictionary order, each once."""
    folded = folded_text(text) if prefilter else None
    items = []
    for entry in entries:
        pattern = entry_pattern(entry)
        if pattern is not None:
            items.append(F.when(_occurs(text, folded, entry, pattern), F.lit(entry.skill)))
    if not items:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*items))
