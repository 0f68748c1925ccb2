"""Exact top-k search by inner product, pruned block by block.

Vectors of whole numbers are packed into segments, and each segment into
blocks of neighbouring rows.  A block keeps the largest and the smallest value
of every dimension; from these, the sum of the best products bounds any score
in the block from above.  For each query the blocks are taken in the order of
their bounds and scored in full, until the next bound falls below the k-th
best score so far.  No candidate that could enter the result is skipped.

Rows whose vector is null, or holds a null or a non-finite component, take no
part.  Repeated rows count once.  Vectors of different lengths never meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .words import mix

BLOCK_ROWS = 64
SEGMENT_ROWS = 4096
QUERY_ROWS = 512
_PACKED = "width int, ids binary, vectors binary"


def whole(vector: Column, scale: int) -> Column:
    """The components times ``scale``, rounded down; null for unusable vectors."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _pack(rows_per_pack: int):
    """Rows (id, vector) of a partition, gathered into packs of one width."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, list[tuple[int, np.ndarray]]] = {}

        def packed(width: int) -> pd.DataFrame:
            ids, vectors = zip(*held.pop(width))
            return pd.DataFrame({"width": [width], "ids": [np.array(ids, np.int64).tobytes()],
                                 "vectors": [np.concatenate(vectors).astype(np.int64).tobytes()]})

        for batch in batches:
            for key, vector in zip(batch["id"], batch["vector"]):
                rows = held.setdefault(len(vector), [])
                rows.append((key, vector))
                if len(rows) == rows_per_pack:
                    yield packed(len(vector))
        for width in list(held):
            yield packed(width)
    return pack


def search_segment(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                   k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best (query row, id, score) of one segment for each query; fewer
    where it has fewer.  Equal scores go to the smaller id."""
    largest = max(1, np.abs(vectors).max(initial=0)) * max(1, np.abs(queries).max(initial=0)) * vectors.shape[1]
    # Floating-point products of whole numbers are exact up to 2**53, and fast.
    kind = np.float64 if largest < 2 ** 53 else np.int64
    blocks = -(-len(ids) // BLOCK_ROWS)
    room = blocks * BLOCK_ROWS - len(ids)
    # The last block is filled up with copies of the last row, which never count.
    ids = np.r_[ids, np.full(room, -1)].reshape(blocks, BLOCK_ROWS)
    counts = np.r_[np.ones(blocks * BLOCK_ROWS - room, bool), np.zeros(room, bool)].reshape(blocks, BLOCK_ROWS)
    vectors = np.r_[vectors, np.repeat(vectors[-1:], room, axis=0)].astype(kind).reshape(blocks, BLOCK_ROWS, -1)
    queries = queries.astype(kind)
    bounds = np.maximum(queries, 0) @ vectors.max(1).T + np.minimum(queries, 0) @ vectors.min(1).T
    order = np.argsort(-bounds, axis=1, kind="stable")
    none = np.iinfo(np.int64).min
    best_score = np.full((len(queries), k), none)
    best_id = np.full((len(queries), k), np.iinfo(np.int64).max)
    active = np.arange(len(queries))
    for turn in range(blocks):
        active = active[bounds[active, order[active, turn]] >= best_score[active, -1]]
        if not len(active):
            break
        block = order[active, turn]
        scores = (vectors[block] @ queries[active, :, None])[:, :, 0].astype(np.int64)
        fits = counts[block] & (ids[block] != query_ids[active, None])
        scores = np.c_[best_score[active], np.where(fits, scores, none)]
        found = np.c_[best_id[active], np.where(fits, ids[block], np.iinfo(np.int64).max)]
        first = np.lexsort((found, ~scores), axis=1)[:, :k]
        best_score[active] = np.take_along_axis(scores, first, 1)
        best_id[active] = np.take_along_axis(found, first, 1)
    row, place = np.nonzero(best_score > none)
    return row, best_id[row, place], best_score[row, place]


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """For each row of ``vectors`` that meets ``is_query``, its k best other
    rows: ``query_id``, ``rank`` (from 1), the id and ``score``.

    The queries are a stated part of the rows, and meet all rows in packs of
    hundreds by thousands; only k rows per query and segment leave a task."""
    rows = (vectors.filter(F.col(vector).isNotNull() & F.col(id).isNotNull())
            .select(F.col(id).alias("id"), F.col(vector).alias("vector"), is_query.alias("is_query")).distinct())
    # Rows with the same strongest dimension stand together: their blocks have close bounds.
    sizes = F.transform("vector", F.abs)
    strongest = F.array_position(sizes, F.array_max(sizes)) * F.signum(
        F.element_at("vector", F.greatest(F.array_position(sizes, F.array_max(sizes)), F.lit(1)).cast("int")))
    rows = materialize(rows.filter(F.size("vector") > 0).withColumn("near", strongest))
    segments = materialize(rows.repartitionByRange("near", "id").sortWithinPartitions("near", "id")
                           .select("id", "vector").mapInPandas(_pack(SEGMENT_ROWS), _PACKED))
    asked = materialize(rows.filter("is_query").repartition("id").select("id", "vector")
                        .mapInPandas(_pack(QUERY_ROWS), _PACKED))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, ids, stored, query_ids, queries in batch.itertuples(index=False):
                asked_ids = np.frombuffer(query_ids, np.int64)
                asked_vectors = np.frombuffer(queries, np.int64).reshape(-1, width)
                row, found, scores = search_segment(np.frombuffer(ids, np.int64),
                                                    np.frombuffer(stored, np.int64).reshape(-1, width),
                                                    asked_ids, asked_vectors, k)
                digests = (asked_vectors.astype(np.uint64) @ mix(np.arange(width, dtype=np.uint64))).view(np.int64)
                yield pd.DataFrame({"query_id": asked_ids[row], "query": digests[row], id: found, "score": scores})

    pairs = (segments.join(asked.withColumnsRenamed({"width": "w", "ids": "query_ids", "vectors": "queries"}),
                           F.col("width") == F.col("w")).drop("w").repartition(F.xxhash64("ids", "query_ids")))
    found = pairs.mapInPandas(search, f"query_id bigint, query bigint, `{id}` bigint, score bigint")
    place = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), id)
    return (found.withColumn("rank", F.row_number().over(place)).filter(F.col("rank") <= k)
            .select("query_id", "rank", id, "score"))
