"""Ranked search against a plain version that scores every document."""

import math
import random
import re
from collections import Counter

from hiregrid.llm import lexical_search, queries

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {ord(c): ord(c) + 32 for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def plain(docs, items, k):
    held = [(doc, Counter(terms(text))) for doc, text in docs]
    documents, words = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    spread, out = Counter(t for _, c in held for t in c), []
    for item, wanted in items:
        scores = Counter()
        for doc, counts in held:
            for t in set(wanted) & set(counts):
                weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * spread[t] + 1)))
                slow = 10 + 90 * counts.total() * documents // words
                scores[doc] += weight * (10 ** 9 * counts[t] // (1000 * counts[t] + 8 * slow))
        best = sorted((-score, doc) for doc, score in scores.items() if score > 0)[:k]
        out += [(item, i + 1, doc, -score) for i, (score, doc) in enumerate(best)]
    return sorted(out, key=str)


def found(spark, docs, items, k=10):
    out = lexical_search.rank(spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3),
                              spark.createDataFrame(items, "item_id bigint, text string"), k)
    return sorted((tuple(r) for r in out.collect()), key=str)


def test_equals_scoring_every_document(spark, monkeypatch):
    """Made-up texts of words with falling frequency, many ties, and small ranges so that every bound is used."""
    monkeypatch.setattr(lexical_search, "RANGE_DOCS", 40)
    draw = random.Random(7)

    def text(n):
        return " ".join(f"W{int(draw.paretovariate(0.6)) % 400}é" for _ in range(n))

    docs = [(i, text(draw.randrange(1, 60))) for i in range(600)] + [(900 + i, "same text W1é W2é") for i in range(30)]
    docs += [(1000, None), (1001, ""), (1002, "?!")]
    items = [(i, text(12)) for i in range(25)] + [(90, "same W2é W1é, Same"), (91, None), (92, "nowhere")]
    assert found(spark, docs, items) == plain(docs, [(i, terms(t)) for i, t in items], 10)
    assert found(spark, docs, items, 3) == plain(docs, [(i, terms(t)) for i, t in items], 3)


def test_rows_of_one_item_and_empty_tables(spark):
    docs = [(1, "red fox"), (2, "red"), (3, "blue")]
    items = [(5, "red"), (5, "fox"), (5, "fox"), (None, "blue")]
    assert found(spark, docs, items) == plain(docs, [(5, ["red", "fox"]), (None, ["blue"])], 10)
    assert found(spark, [], items) == [] and found(spark, docs, []) == [] and found(spark, docs, [(1, "...")]) == []


def test_items_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", 8)
    docs, items = [(i, f"t{i} t{i + 1} all") for i in range(9)], [(i, f"t{i} all") for i in range(8)]
    assert found(spark, docs, items) == plain(docs, [(i, terms(t)) for i, t in items], 10)


def test_columns_of_the_query(spark, odd):
    out = queries.documents_for_items(spark, odd)
    assert out.columns == ["item_id", "rank", "doc_id", "score"] and out.filter("rank > 10 or score <= 0").count() == 0
