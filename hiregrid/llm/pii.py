"""Personal data in texts: checked forms, and likely ones by weak supervision.

E-mail addresses, IP addresses, card and phone numbers are found by their form
and kept where a check on their value holds.  Values that fail the check may be
personal data all the same.  Several labelers vote on every match: the form,
gazetteers of prefixes and endings, and the words around it.  Nobody labels the
matches; expectation-maximisation estimates from the votes' agreement how
reliable each labeler is, and how likely each match is personal data.  A
logistic classifier is trained on these likelihoods and judges all matches that
the check leaves out.

A null text holds nothing.  Only SQL functions run on the rows; what reaches
the driver is one count for each combination of votes, at most ``4 * 3 ** 5``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .spans import SPAN, matches

KINDS = ["email", "ip", "card", "phone", "likely"]
# A match begins where the last one ended or where no longer one could begin;
# without that, a long run of characters would be read again from each of them.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LABELERS = ["form", "shape", "gazetteer", "context", "surroundings"]
CONTEXT_CHARS = 40
CUES = r"(?i)\b(e-?mail|mail|contact|call|phone|tel|mobile|fax|card|visa|account|address|ip|user|name)\b"
COUNTER_CUES = r"(?i)\b(version|release|page|chapter|section|isbn|issn|article|line|figure|table)\b"
# Ends of mail domains, first digits of card issuers, and country calling codes.
GAZETTEERS = {
    "email": r"(?i)\.(com|org|net|edu|gov|info|io|de|fr|es|uk|it|nl|eu|in)$",
    "ip": r"^(10|127|172|192)\.",
    "card": r"^(3[47]|4|5[1-5]|6)",
    "phone": r"^\+(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
}
SHAPES = {
    "email": r"^[^@]{2,64}@.{4,}$",
    "ip": r"^([0-9]{1,3}\.){3}[0-9]{1,3}$",
    "card": r"^([0-9]{4}[ -]?){3}[0-9]{1,7}$",
    "phone": r"^\+[0-9]{1,3}[ (.-]",
}
ROUNDS = 50


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the check sum of card numbers."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(
        i % 2 == 1, (c.cast("int") * 2) % 10 + F.floor(c.cast("int") / 5).cast("int")).otherwise(c.cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def valid(span: Column) -> Column:
    """Whether a match passes the check of its kind."""
    value, kind = span["value"], span["kind"]
    digits = F.regexp_replace(value, r"[^0-9]", "")
    size = F.length(digits)
    octets = F.forall(F.split(value, r"\."), lambda x: F.length(F.ltrim(x, F.lit("0"))) <= 3)
    small = F.forall(F.split(value, r"\."), lambda x: F.coalesce(x.try_cast("int") <= 255, F.lit(False)))
    return (F.when(kind == "email", True).when(kind == "ip", octets & small)
            .when(kind == "card", F.when(size.between(12, 19), _luhn(digits)).otherwise(False))
            .otherwise(size.between(9, 15)))


def _votes(text: Column, span: Column) -> Column:
    """One vote of each labeler: 1 for personal data, -1 against, 0 for none."""
    def by_kind(patterns: dict[str, str]) -> Column:
        return F.coalesce(*(F.when(span["kind"] == k, span["value"].rlike(p)) for k, p in patterns.items()))

    before = F.substring(text, F.greatest(F.lit(1), span["start"] - CONTEXT_CHARS + 1),
                         F.least(span["start"], F.lit(CONTEXT_CHARS)))
    near = F.concat(F.substring(text, span["start"], F.when(span["start"] > 0, 1).otherwise(0)), F.lit(" "),
                    F.substring(text, span["end"] + 1, F.lit(1)))
    return F.array(
        F.when(valid(span), 1).otherwise(-1), F.when(by_kind(SHAPES), 1).otherwise(-1),
        F.when(by_kind(GAZETTEERS), 1).otherwise(0),
        F.when(before.rlike(CUES), 1).when(before.rlike(COUNTER_CUES), -1).otherwise(0),
        F.when(near.rlike(r"[A-Za-z0-9]"), -1).otherwise(0))


def _sigmoid(x: float) -> float:
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, x))))


def estimate(counts: list[tuple[tuple[int, ...], int]]) -> list[float]:
    """Expectation-maximisation over (votes, count): how likely a match with
    these votes is personal data.  It begins with the majority's opinion; each
    round learns how often a labeler gives each vote on either side."""
    likely = [_sigmoid(sum(votes)) for votes, _ in counts]
    for _ in range(ROUNDS):
        yes = sum(p * n for p, (_, n) in zip(likely, counts)) + 1
        no = sum((1 - p) * n for p, (_, n) in zip(likely, counts)) + 1
        odds = [math.log(yes / no)] * len(counts)
        for labeler in range(len(LABELERS)):
            for vote in (-1, 0, 1):
                given = [i for i, (votes, _) in enumerate(counts) if votes[labeler] == vote]
                share = ((sum(likely[i] * counts[i][1] for i in given) + 1) / (yes + 3)
                         / ((sum((1 - likely[i]) * counts[i][1] for i in given) + 1) / (no + 3)))
                for i in given:
                    odds[i] += math.log(share)
        likely = [_sigmoid(x) for x in odds]
    return likely


def fit(counts: list[tuple[tuple[int, ...], int]], likely: list[float]) -> list[float]:
    """Weights of a logistic classifier on the votes, the last for the base,
    by gradient steps on the likelihoods."""
    weights, total = [0.0] * (len(LABELERS) + 1), sum(n for _, n in counts)
    for _ in range(40 * ROUNDS):
        slope = [0.0] * len(weights)
        for (votes, n), p in zip(counts, likely):
            inputs = (*votes, 1)
            miss = n * (p - _sigmoid(sum(w * x for w, x in zip(weights, inputs))))
            slope = [s + miss * x for s, x in zip(slope, inputs)]
        weights = [w + s / total - 1e-4 * w for w, s in zip(weights, slope)]
    return weights


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``checked``, the spans that pass the check of their kind,
    and ``personal``: those and the ones that the classifier finds likely."""
    body = F.coalesce(F.col(text), F.lit(""))
    found = docs.withColumn("_found", F.concat(*(matches(body, p, kind) for kind, p in PATTERNS.items())))
    votes = (found.filter(F.size("_found") > 0).select(body.alias("_body"), F.explode("_found").alias("_span"))
             .select(F.col("_span.kind").alias("kind"), _votes(F.col("_body"), F.col("_span")).alias("votes"))
             .groupBy("kind", "votes").count().collect())
    weights = {}
    for kind in PATTERNS:
        counts = sorted((tuple(r.votes), r["count"]) for r in votes if r.kind == kind)
        weights[kind] = fit(counts, estimate(counts)) if counts else [0.0] * len(LABELERS) + [-1.0]

    def likely(span: Column) -> Column:
        held = F.coalesce(*(F.when(span["kind"] == k, F.array(*map(F.lit, w))) for k, w in weights.items()))
        terms = F.zip_with(F.concat(_votes(body, span), F.array(F.lit(1))), held, lambda v, w: v * w)
        return F.aggregate(terms, F.lit(0.0), lambda total, x: total + x) > 0

    found = found.withColumn("checked", F.filter("_found", valid))
    others = F.filter("_found", lambda s: ~valid(s) & likely(s) & ~F.exists(
        "checked", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
    others = F.transform(others, lambda s: s.withField("kind", F.lit("likely")))
    others = F.when(F.size("_found") > F.size("checked"), others).otherwise(F.array().cast(SPAN))
    return found.withColumn("personal", F.concat("checked", others)).drop("_found")
