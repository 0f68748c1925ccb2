"""Documents ranked for given items by the rare terms that they share.

The terms of the items are dealt to owners by the number of documents that hold
them, the rarest first.  Bundles with the scores found so far, one for each item
and range of documents, pass from owner to owner: at each stage they are
cogrouped with that owner's postings, which add their whole-number shares.  The
k-th best score so far is a lower bound of the final one; documents that cannot
reach it with all terms still to come leave their bundle, and late, frequent
terms open no new ones.  Nothing that could enter the result is left out.

A range holds some thousand documents, so every task's data is bounded, however
frequent a term is.  Items are taken in blocks of bounded size.

Terms are runs of ASCII letters and digits and of all characters beyond ASCII,
A to Z in lower case.  Null and empty texts have none.  Rows with the same item
id make one item with the terms of all of them; a document row that is repeated
is ranked as often as it occurs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from math import ceil, floor, log

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .words import in_buffers, range_hasher

RANGE_DOCS = 8192
ITEM_BYTES = 8 << 20
# Owners take the terms held by up to these parts of all documents.
OWNERS = (1 / 256, 1 / 32, 1 / 4, 1)
_TERM = np.zeros(256, dtype=bool)
_TERM[np.r_[48:58, 65:91, 97:123, 128:256]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_INDEX = "range bigint, ids binary, lengths binary, terms binary, docs binary, counts binary"
_BUNDLE = "range bigint, item int, docs binary, scores binary, best array<bigint>"


def _terms(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every term of the texts, and the text that it stands in."""
    data = _LOWER[np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)]
    edges = np.flatnonzero(np.diff(np.r_[False, _TERM[data]].view(np.int8)))
    ends = np.cumsum([len(t) + 1 for t in texts])
    return range_hasher(data)(edges[::2], edges[1::2]), np.searchsorted(ends, edges[::2], side="right")


def _index(vocabulary: np.ndarray) -> Callable:
    """Postings of the terms in ``vocabulary`` (sorted hashes), by range."""
    def packed(number: int, ids: list, lengths: list, postings: list) -> pd.DataFrame:
        # Documents of a range stand in the order of their ids, postings in that of the terms.
        ids, lengths = np.array(ids, np.int64), np.concatenate(lengths)
        order = np.argsort(ids, kind="stable")
        place = np.empty(len(ids), np.int32)
        place[order] = np.arange(len(ids))
        terms, docs, counts = (np.concatenate(x) for x in zip(*postings))
        docs = place[docs]
        by_term = np.lexsort((docs, terms))
        return pd.DataFrame({"range": [number], "ids": [ids[order].tobytes()], "lengths": [lengths[order].tobytes()],
                             "terms": [terms[by_term].astype(np.int32).tobytes()], "docs": [docs[by_term].tobytes()],
                             "counts": [counts[by_term].astype(np.int32).tobytes()]})

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        ids, lengths, postings = [], [], []
        for batch in batches:
            texts = [text.encode() if text else b"" for text in batch["text"]]
            for begin, end in in_buffers(texts):
                hashes, owner = _terms(texts[begin:end])
                lengths.append(np.bincount(owner, minlength=end - begin))
                place = np.searchsorted(vocabulary, hashes)
                place[place == len(vocabulary)] = 0
                wanted = vocabulary[place] == hashes
                found, n = np.unique((owner[wanted] + len(ids)) * len(vocabulary) + place[wanted], return_counts=True)
                postings.append((found % len(vocabulary), found // len(vocabulary), n))
                ids += batch["doc_id"].iloc[begin:end].tolist()
                if len(ids) >= RANGE_DOCS:
                    yield packed(number, ids, lengths, postings)
                    number, ids, lengths, postings = number + 1, [], [], []
        if ids:
            yield packed(number, ids, lengths, postings)
    return index


def _arrays(row, *names: str) -> list[np.ndarray]:
    kinds = {"ids": np.int64, "lengths": np.int64, "scores": np.int64}
    return [np.frombuffer(getattr(row, name), kinds.get(name, np.int32)) for name in names]


def _shares(row, weights: np.ndarray, documents: int, words: int) -> np.ndarray:
    """What each posting of a range adds to the score of its document."""
    lengths, terms, docs, counts = _arrays(row, "lengths", "terms", "docs", "counts")
    slow = 10 + 90 * lengths[docs] * documents // words
    counts = counts.astype(np.int64)
    return weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * slow))


def _statistics(size: int, weights: np.ndarray | None = None, documents: int = 0, words: int = 0) -> Callable:
    """For each term of a task's ranges the number of documents and, given the
    weights, the most that it adds to one."""
    def statistics(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, most = np.zeros(size, np.int64), np.zeros(size, np.int64)
        for batch in batches:
            for row in batch.itertuples(index=False):
                terms, = _arrays(row, "terms")
                held += np.bincount(terms, minlength=size)
                if weights is not None:
                    np.maximum.at(most, terms, _shares(row, weights, documents, words))
        found = np.flatnonzero(held)
        yield pd.DataFrame({"term": found, "held": held[found], "most": most[found]})
    return statistics


def _by_term(index: DataFrame, function: Callable, size: int) -> tuple[np.ndarray, np.ndarray]:
    """One value for each term of the items' block, which bounds what the driver gets."""
    found = index.mapInPandas(function, "term int, held bigint, most bigint").groupBy("term").agg(
        F.sum("held").alias("held"), F.max("most").alias("most")).toPandas()
    held, most = np.zeros(size, np.int64), np.zeros(size, np.int64)
    held[found["term"]], most[found["term"]] = found["held"], found["most"]
    return held, most


def _owned(owner: int, owners: np.ndarray, weights: np.ndarray, documents: int, words: int) -> Callable:
    """The postings of one owner's terms, with their shares of the score."""
    def owned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                terms, docs = _arrays(row, "terms", "docs")
                own = owners[terms] == owner
                yield pd.DataFrame({"range": [row.range], "ids": [row.ids], "terms": [terms[own].tobytes()],
                                    "docs": [docs[own].tobytes()],
                                    "scores": [_shares(row, weights, documents, words)[own].tobytes()]})
    return owned


def _add(items: list[np.ndarray], reach: np.ndarray, later: np.ndarray, bounds: np.ndarray, k: int, last: bool) -> Callable:
    """Adds an owner's shares to the bundles of a range.  For each item,
    ``reach`` is the most that this owner's terms and all later ones can add,
    ``later`` that of the later ones, and ``bounds`` the k-th best score so far."""
    def add(bundles: pd.DataFrame, postings: pd.DataFrame) -> pd.DataFrame:
        held = {row.item: _arrays(row, "docs", "scores") for row in bundles.itertuples(index=False) if row.item >= 0}
        out = []
        for row in postings.itertuples(index=False):
            ids, terms, docs, shares = _arrays(row, "ids", "terms", "docs", "scores")
            present, begins = np.unique(terms, return_index=True)
            ends = np.r_[begins[1:], len(terms)]
            for item, wanted in enumerate(items):
                scores = np.zeros(len(ids), np.int64)
                for at in np.flatnonzero(np.isin(present, wanted, assume_unique=True)):
                    scores[docs[begins[at]:ends[at]]] += shares[begins[at]:ends[at]]
                if item in held:
                    known, before = held[item]
                    scores[known] += before
                if reach[item] < bounds[item]:  # a document without any score so far is too late
                    known = held[item][0] if item in held else np.zeros(0, np.int32)
                    found = known
                else:
                    found = np.flatnonzero(scores)
                scores = scores[found]
                best = -np.sort(-scores)[:k]
                least = max(bounds[item], best[-1] if len(best) == k else 1)
                stay = scores + later[item] >= least
                found, scores = found[stay], scores[stay]
                if last:
                    first = np.lexsort((found, -scores))[:k]
                    found, scores = ids[found[first]], scores[first]
                if len(found):
                    out.append((row.range, item, found.astype(np.int64 if last else np.int32).tobytes(),
                                scores.tobytes(), best.tolist()))
        return pd.DataFrame(out, columns=["range", "item", "docs", "scores", "best"])
    return add


def _results(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples(index=False):
            scores = np.frombuffer(row.scores, np.int64)
            yield pd.DataFrame({"item": row.item, "doc_id": np.frombuffer(row.docs, np.int64), "score": scores})


def _search(docs: DataFrame, items: list[np.ndarray], vocabulary: np.ndarray, k: int) -> DataFrame:
    """``item``, ``rank``, ``doc_id`` and ``score`` for a block of items, each
    given by the places of its terms in ``vocabulary``."""
    spark, size = docs.sparkSession, len(vocabulary)
    index = materialize(docs.mapInPandas(_index(vocabulary), _INDEX))

    def totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lengths = [_arrays(row, "lengths")[0] for row in batch.itertuples(index=False)]
            yield pd.DataFrame({"documents": [sum(int((x > 0).sum()) for x in lengths)],
                                "words": [sum(int(x.sum()) for x in lengths)]})

    documents, words = index.mapInPandas(totals, "documents bigint, words bigint").agg(
        F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    words = max(1, words)
    held, _ = _by_term(index, _statistics(size), size)
    weights = np.array([floor(1000 * log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    _, most = _by_term(index, _statistics(size, weights, documents, words), size)
    owners = np.searchsorted(np.array(OWNERS) * documents, held)
    owners = np.minimum(owners, len(OWNERS) - 1)

    def reach(first: int) -> np.ndarray:
        return np.array([most[item[owners[item] >= first]].sum() for item in items], np.int64)

    bounds = np.zeros(len(items), np.int64)
    bundles = spark.createDataFrame([], _BUNDLE)
    for owner in range(len(OWNERS)):
        last = owner == len(OWNERS) - 1
        postings = index.mapInPandas(_owned(owner, owners, weights, documents, words),
                                     "range bigint, ids binary, terms binary, docs binary, scores binary")
        bundles = materialize(bundles.groupBy("range").cogroup(postings.groupBy("range")).applyInPandas(
            _add(items, reach(owner), reach(owner + 1), bounds, k, last), _BUNDLE))
        if not last:
            place = Window.partitionBy("item").orderBy(F.desc("score"))
            scores = bundles.select("item", F.explode("best").alias("score"))
            kth = scores.withColumn("rank", F.row_number().over(place)).filter(F.col("rank") <= k).filter(F.col("rank") == k)
            for item, score in kth.select("item", "score").collect():
                bounds[item] = max(bounds[item], score)
    place = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return (bundles.mapInPandas(_results, "item int, doc_id bigint, score bigint")
            .withColumn("rank", F.row_number().over(place)).filter(F.col("rank") <= k))


def rank(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents (``doc_id``, ``text``) of the highest positive score
    for each item (``item_id``, ``text``), equal scores in the order of doc_id.

    With N documents that have terms, a term in n of them weighs
    w = floor(1000 * ln((2N + 2) / (2n + 1))).  A document that holds it t times gets
    w * (10^9 t div (1000 t + 8m)), where m is 10 plus 90 times the document's
    length over the average."""
    spark, kind = docs.sparkSession, items.schema["item_id"].dataType.simpleString()
    texts = items.select("item_id", F.coalesce("text", F.lit("")).alias("text")).distinct()
    blocks = max(1, ceil((texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / ITEM_BYTES))
    schema = f"item_id {kind}, rank int, doc_id bigint, score bigint"
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        terms: dict = {}
        for item, text in texts.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            terms[item] = np.union1d(terms.get(item, np.zeros(0, np.uint64)), _terms([text.encode()])[0])
        names = list(terms)
        vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *terms.values()]))
        if not len(vocabulary):
            continue
        ranked = _search(docs.select("doc_id", "text"), [np.searchsorted(vocabulary, terms[x]) for x in names], vocabulary, k)
        named = F.broadcast(spark.createDataFrame(list(enumerate(names)), f"item int, item_id {kind}"))
        found = found.union(ranked.join(named, "item").select("item_id", "rank", "doc_id", "score"))
    return found
