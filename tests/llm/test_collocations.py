"""Phrase mining against a plain count of all phrases."""

import re
from collections import Counter, defaultdict
from zlib import crc32

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hiregrid.llm import collocations

LOWER = {ord(c): ord(c) + 32 for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def plain(rows, least, best):
    counts, totals, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            totals[lang] += len(words)
            counts[lang].update(words[i:i + n] for n in range(1, 6) for i in range(len(words) - n + 1))
    for lang, found in counts.items():
        scored = []
        for phrase, a in found.items():
            longer = (p for p in found if len(p) > len(phrase) and found[p] >= a
                      and any(p[i:i + len(phrase)] == phrase for i in range(len(p))))
            if a >= least and len(phrase) > 1 and not any(longer):
                cuts = [(found[phrase[:k]], found[phrase[k:]]) for k in range(1, len(phrase))]
                score, _, left, right = min((1000 * a * totals[lang] // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
                scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, x, y, totals[lang], -s)
                for i, (s, a, p, x, y) in enumerate(sorted(scored)[:best])]
    return sorted(out)


@pytest.mark.parametrize("least, best", [(3, 2000), (8, 20)])
def test_equals_a_plain_count(spark, least, best):
    """Made-up texts: phrases of several lengths, repeated words, a language's name as a word, odd white space."""
    texts = [f"The red\tfox{'.' * (i % 3 == 0)} runs  over en en en, über Élan! ONE two three four five six {i % 7} {i % 5}\n"
             for i in range(60)]
    rows = [(["en", "de", None][i % 3], text * (1 + i % 4)) for i, text in enumerate(texts)]
    rows += [("en", None), ("en", ""), ("de", " . ,"), ("en", "de de de de"), ("de", "en en en en")] * 4
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    found = collocations.collocations(docs, F.col("lang"), F.col("text"), least, best).collect()
    assert sorted(tuple(r) for r in found) == plain(rows, least, best) and found


def test_a_sample_without_proposals(spark, monkeypatch):
    """A sample that proposes nothing costs further passes, not results."""
    monkeypatch.setattr(collocations, "SAMPLE", 0.0)
    rows = [("en", "one two three four five six")] * 9
    docs = spark.createDataFrame(rows, "lang string, text string")
    found = collocations.collocations(docs, F.col("lang"), F.col("text"), 5, 50).collect()
    assert sorted(tuple(r) for r in found) == plain(rows, 5, 50)


def test_long_texts_are_cut_between_pieces(monkeypatch):
    monkeypatch.setattr(collocations, "LONG_TEXT", 10)
    for text in (b"", b"short", b"one two, three four five six seven. eight", b"no cut at all in this text", b"a,b,c,d,e,f,g,h,i,j,k,l"):
        parts = list(collocations._in_parts(text))
        assert b"".join(parts) == text and all(p[-1:] in b".," for p in parts[:-1])


def test_no_documents(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert collocations.collocations(docs, F.col("lang"), F.col("text")).count() == 0


def test_counts_are_shuffled_packed():
    """A corpus has very many phrases, and each task reports most of them."""
    words = "alpha beta gamma delta epsilon zeta eta theta iota kappa".split()
    phrases = [f"{a} {b} {c} {d}" for a in words for b in words for c in words for d in words]
    counts = pa.table([["en"] * len(phrases), phrases, [crc32(p[:9].encode()) for p in phrases], [2] * len(phrases)],
                      schema=collocations._NAMED)
    reported = list(collocations._packed(counts))
    assert sum(b.num_rows for b in reported) <= collocations.SLICES and sum(b.nbytes for b in reported) < counts.nbytes / 2
    twice = pa.Table.from_batches(reported * 2).sort_by("slice").to_batches(7)
    found = pa.Table.from_batches(collocations._add_up(4, 4)(iter(twice)))
    assert sorted(found["phrase"].to_pylist()) == sorted(phrases) and set(found["n"].to_pylist()) == {4}
    assert not sum(b.num_rows for b in collocations._add_up(5, 5)(iter(twice)))
