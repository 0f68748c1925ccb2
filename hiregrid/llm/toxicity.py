"""Toxicity scores from a weighted lexicon.

Texts are folded first: letter case, look-alike letters of other scripts,
full-width and mathematical forms and digits or signs used as letters all become plain letters.
An Aho-Corasick automaton then finds every lexicon term in one pass.  Terms
begin at a word's start and may be stems.  A hit inside an exception phrase
does not count.  The weights of the hits, added up and set against the text's
length, give a score between 0 and 1 by a fitted logistic curve.

``train`` learns terms, weights, exceptions and the curve from a bounded
sample of labelled documents.  A null text counts as an empty one.
"""

from __future__ import annotations

import functools
import math
import sys
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled documents that a lexicon is learned from, at most.
SAMPLE_ROWS = 12_000
# Terms are word beginnings of these lengths, found in so many toxic documents.
TERM_CHARS = range(3, 11)
LEAST_TOXIC_DOCS = 3
# A term must be so much likelier in toxic documents than in others.
LEAST_LOG_ODDS = 3.0

# Letters of other scripts and signs, each above the plain letter it resembles.
LOOKALIKES = str.maketrans(
    "авеіјкмнорсѕтухαεικνορτυχ0134578@$",
    "abeijkmhopcstyxaeikvoptuxoieastbas")
_CODE_POINTS = sys.maxunicode + 1


@functools.cache
def _fold_table() -> np.ndarray:
    """The folded code point of every code point."""
    def fold(c: int) -> int:
        plain = unicodedata.normalize("NFKC", chr(c)).lower() if not 0xD800 <= c < 0xE000 else chr(c)
        plain = plain.translate(LOOKALIKES)
        return ord(plain) if len(plain) == 1 else c
    table = np.fromiter(map(fold, range(_CODE_POINTS)), dtype=np.uint32, count=_CODE_POINTS)
    letter = np.fromiter((chr(c).isalnum() and not 0xD800 <= c < 0xE000 for c in table.tolist()),
                         dtype=bool, count=_CODE_POINTS)
    return np.where(letter, table, np.uint32(32))


def fold(text: str) -> str:
    """The text in plain letters; whatever is no letter becomes a space.
    One space stands before the text and one after it."""
    chars = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    return " " + _fold_table()[chars].tobytes().decode("utf-32-le") + " "


@dataclass
class Lexicon:
    """Terms (each begins with a space: the start of a word) with weights,
    phrases in which no hit counts, and the curve from hits to scores."""

    weights: dict[str, float] = field(default_factory=dict)
    exceptions: list[str] = field(default_factory=list)
    slope: float = 1.0
    base: float = -2.0

    def automaton(self) -> ahocorasick.Automaton | None:
        """Finds terms and exception phrases; None for an empty lexicon."""
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(term, (len(term), weight))
        for phrase in self.exceptions:
            found.add_word(phrase, (len(phrase), None))
        if not len(found):
            return None
        found.make_automaton()
        return found

    def evidence(self, texts: list[str]) -> np.ndarray:
        """For each text the weight of its hits over the logarithm of its length."""
        automaton = self.automaton()
        return np.array([self._weigh(fold(t), automaton) for t in texts], dtype=float)

    @staticmethod
    def _weigh(text: str, automaton: ahocorasick.Automaton | None) -> float:
        if automaton is None:
            return 0.0
        hits: dict[int, float] = {}  # the heaviest term at each word
        spared: list[tuple[int, int]] = []
        for end, (size, weight) in automaton.iter(text):
            begin = end - size + 1
            if weight is None:
                spared.append((begin, end))
            else:
                hits[begin] = max(weight, hits.get(begin, 0.0))
        if spared and hits:
            covered = np.zeros(len(text) + 1, dtype=np.int64)
            for begin, end in spared:
                covered[begin] += 1
                covered[end] -= 1
            inside = np.cumsum(covered) > 0
            hits = {b: w for b, w in hits.items() if not inside[b]}
        return sum(hits.values()) / math.log(10 + len(text))

    def scores(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.base + self.slope * self.evidence(texts), -30, 30)))


def _terms(texts: pd.Series) -> Iterator[set[str]]:
    """The distinct word beginnings and whole words of each text."""
    for text in texts:
        words = {f" {w}" for w in fold(text or "").split()}
        yield {w[:n + 1] for w in words for n in TERM_CHARS if len(w) > n} | {f"{w} " for w in words}


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Toxic and other documents with each term, of those in any toxic document."""
    toxic, other = Counter(), Counter()
    for batch in batches:
        for label, terms in zip(batch["toxic"], _terms(batch["text"])):
            (toxic if label else other).update(terms)
    for counts, name in ((toxic, "toxic"), (other, "other")):
        # A term that is rare among the other documents of a task weighs little
        # there, but all are sent: their sums decide.
        items = list(counts.items())
        for k in range(0, len(items), 50_000):
            part = pd.DataFrame(items[k:k + 50_000], columns=["term", name])
            yield part.reindex(columns=["term", "toxic", "other"], fill_value=0)


def _shortest(weights: dict[str, float]) -> dict[str, float]:
    """Terms without those that a shorter term of nearly their weight covers."""
    kept: dict[str, float] = {}
    for term in sorted(weights, key=len):
        if all(kept.get(term[:n], -1) < weights[term] - 0.7 for n in range(2, len(term))):
            kept[term] = weights[term]
    return kept


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and base of a logistic curve, by Newton's method with a small penalty."""
    design, w = np.column_stack([x, np.ones_like(x)]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2),
                               design.T @ (y - p) - 1e-2 * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return float(w[0]), float(w[1])


def train(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """A lexicon from ``labels`` (doc_id, toxic 0 or 1) and their texts.
    Without toxic documents it is empty and every score is low."""
    chosen = (labels.filter("toxic is not null and doc_id is not null").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(SAMPLE_ROWS))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    totals = sample.agg(F.count_if(F.expr("toxic = 1")).alias("toxic"), F.count_if(F.expr("toxic = 0")).alias("other")).first()
    odds = F.log((F.col("toxic") + 0.1) / (totals.toxic + 0.2)) - F.log((F.col("other") + 0.1) / (totals.other + 0.2))
    found = (sample.mapInPandas(_count_terms, "term string, toxic bigint, other bigint")
             .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
             .filter(F.col("toxic") >= LEAST_TOXIC_DOCS).withColumn("weight", odds)
             .filter(F.col("weight") >= LEAST_LOG_ODDS).orderBy("term").collect())
    # The sample bounds the number of terms and phrases, so all are kept.
    lexicon = Lexicon(_shortest({r.term: r.weight for r in found}))
    if not lexicon.weights:
        return lexicon

    def around_hits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The word of each hit, with the word before it and alone."""
        automaton = lexicon.automaton()
        for batch in batches:
            rows = []
            for text, toxic in zip(map(fold, batch["text"].fillna("")), batch["toxic"]):
                words = {(end - size + 1, text.index(" ", end)) for end, (size, _) in automaton.iter(text.rstrip() + " ")
                         if end - size + 1 < len(text.rstrip())}
                rows += [(phrase, toxic) for phrase in
                         {text[a:b + 1] for a, b in words} | {text[text.rfind(" ", 0, a):b + 1] for a, b in words if a}]
            yield pd.DataFrame(rows, columns=["phrase", "toxic"])

    phrases = (sample.mapInPandas(around_hits, "phrase string, toxic bigint").groupBy("phrase")
               .agg(F.count_if(F.expr("toxic = 0")).alias("other"), F.sum("toxic").alias("toxic"))
               .filter("other >= 2 and toxic = 0").orderBy("phrase").collect())
    lexicon.exceptions = [r.phrase for r in phrases if r.phrase not in lexicon.weights]

    points = sample.select("toxic", evidence(F.col("text"), lexicon).alias("x")).limit(SAMPLE_ROWS).toPandas()
    lexicon.slope, lexicon.base = _fit_curve(points["x"].to_numpy(), points["toxic"].to_numpy(dtype=float))
    return lexicon


def evidence(text: Column, lexicon: Lexicon) -> Column:
    @F.arrow_udf("double")
    def weigh_batch(batch: pa.Array) -> pa.Array:
        return pa.array(lexicon.evidence([t or "" for t in batch.to_pylist()]), pa.float64())

    return weigh_batch(text)


def score(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``docs`` with ``score``, the probability that a text is toxic."""
    z = F.lit(lexicon.base) + F.lit(lexicon.slope) * evidence(F.col("text"), lexicon)
    return docs.withColumn("score", 1 / (1 + F.exp(-z)))
