"""Skill tagging of postings with a dictionary (see functions.skills)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.skills import (SkillEntry, folded_text, mask_names, masks_to_skills,
                                search_text, skill_masks)

ID = "posting_id"


def search_texts(postings: DataFrame) -> DataFrame:
    """One row per postings row: posting_id and the text skills are searched in."""
    return postings.select(ID, search_text(F.col("title"), F.col("description")).alias("text"))


def with_skill_masks(rows: DataFrame, entries: list[SkillEntry]) -> DataFrame:
    """Add one bit-mask column per 63 skills from each row's search text.

    The text and its case-folded copy are computed once per row, in their
    own projection, and each skill's regex runs only when the literal
    prefilter on the folded copy passes."""
    texts = rows.withColumn("_text", search_text(F.col("title"), F.col("description")))
    texts = texts.withColumn("_folded", folded_text(F.col("_text")))
    masked = texts.select("*", *skill_masks(F.col("_text"), entries, F.col("_folded")))
    return masked.drop("_text", "_folded")


def skills_per_posting(postings: DataFrame, entries: list[SkillEntry]) -> DataFrame:
    """One row per distinct posting_id with the skills found in any of its
    rows, in dictionary order.  Masks OR together map-side, so repeated ids
    never gather their rows in one place."""
    names = mask_names(entries)
    rows = postings.select(ID, "title", "description")
    masked = with_skill_masks(rows, entries)
    merged = masked.groupBy(ID).agg(*[F.bit_or(n).alias(n) for n in names])
    return merged.select(ID, masks_to_skills([F.col(n) for n in names], entries).alias("skills"))


def extract_skills(postings: DataFrame, entries: list[SkillEntry]) -> DataFrame:
    """posting_id and its matched skills (empty array when none)."""
    return skills_per_posting(postings, entries)


def skill_pairs(postings: DataFrame, entries: list[SkillEntry]) -> DataFrame:
    """Distinct (posting_id, skill) pairs matched in the postings' texts."""
    per_posting = skills_per_posting(postings, entries)
    return per_posting.select(ID, F.explode("skills").alias("skill"))


def retag_backfill(postings: DataFrame, entries: list[SkillEntry]) -> DataFrame:
    """All pairs the current dictionary finds in the stored postings; the
    stored pairs play no part."""
    return skill_pairs(postings, entries)


def row_skill_pairs(rows: DataFrame, entries: list[SkillEntry], keep: list[str]) -> DataFrame:
    """(posting_id, skill, *keep) for each row's matched skills, without
    grouping: for rows whose posting ids are already unique, such as the
    postings a load adds."""
    names = mask_names(entries)
    rows = rows.select(ID, "title", "description", *keep)
    masked = with_skill_masks(rows, entries)
    skills = masks_to_skills([F.col(n) for n in names], entries)
    return masked.select(ID, F.explode(skills).alias("skill"), *keep)


def row_skills(rows: DataFrame, entries: list[SkillEntry]) -> DataFrame:
    """``rows`` with a ``skills`` array for each row's own search text."""
    names = mask_names(entries)
    masked = with_skill_masks(rows, entries)
    return masked.withColumn("skills", masks_to_skills([F.col(n) for n in names], entries)).drop(*names)
