"""Quality rules: text statistics judged by an isolation forest.

``statistics`` counts words, symbols, repeated lines and repeated word windows
over whole texts.  ``train`` grows an isolation forest on the statistics of the
good documents in a bounded sample of labelled ones: random splits isolate unusual documents
after few steps, so a short mean path marks an anomaly.  The path length below
which a document is rejected is calibrated on the same labels: it rejects as
many poor documents as it can while keeping nearly all good ones.

A null text counts as an empty one.  Documents with fewer than ``MIN_WORDS``
words, or with most words in repeated windows, fail before the forest is asked.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import in_buffers, mix, split_words

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
TREES = 100
TREE_ROWS = 256
# Labelled documents that the forest and its threshold are fitted on, at most.
SAMPLE_ROWS = 20_000
# Share of good labelled documents that the threshold must keep.
KEEP_GOOD = 0.998

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
EXTRA = ["n_upper"]
SYMBOLS = b"#*$%&|<>"
STATISTICS = f"struct<{', '.join(f'{c}: bigint' for c in COUNTS + EXTRA)}, path: double>"


def _byte_table(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(members, np.uint8))


def _duplicate_lines(text: bytes) -> int:
    """Lines holding a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def count_texts(texts: list[bytes]) -> np.ndarray:
    """One row of COUNTS and EXTRA for each text."""
    tables = [_byte_table(x) for x in (SYMBOLS, bytes(range(65, 91)))]
    rows = []
    for a, b in in_buffers(texts):
        words = split_words(texts[a:b])
        n_words = np.diff(words.first)
        begins = words.text_starts[:-1]
        not_space = ~_byte_table(b" \t\n\r\x0b\x0c")[words.data]
        chars = np.add.reduceat(not_space & (words.data & 0xC0 != 0x80), begins, dtype=np.int64)
        symbols, upper = (np.add.reduceat(t[words.data], begins, dtype=np.int64) for t in tables)
        window, whole = words.windows(3)
        owner = np.repeat(np.arange(b - a), n_words)
        keys = mix(window ^ mix(owner.astype(np.uint64)))[whole]
        _, inverse, times = np.unique(keys, return_inverse=True, return_counts=True)
        found = np.flatnonzero(whole)[times[inverse] > 1]
        repeated = np.zeros(len(owner) + 3, dtype=bool)
        for k in range(3):
            repeated[found + k] = True
        repeats = np.bincount(owner[repeated[:len(owner)]], minlength=b - a)
        copies = [_duplicate_lines(t) for t in texts[a:b]]
        rows.append(np.column_stack([n_words, chars, symbols, copies, repeats, upper]))
    return np.concatenate(rows) if rows else np.zeros((0, len(COUNTS + EXTRA)), dtype=np.int64)


def statistics(text: Column, forest: Forest | None = None) -> Column:
    """COUNTS and EXTRA of a text column as a struct, with ``path``: the mean
    path length in the forest, null without one."""

    @F.arrow_udf(STATISTICS)
    def count_batch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            counts = count_texts([(t or "").encode() for t in batch.to_pylist()])
            paths = forest.paths(features(counts)) if forest and len(counts) else [None] * len(counts)
            yield pa.StructArray.from_arrays([*(pa.array(c, pa.int64()) for c in counts.T), pa.array(paths, pa.float64())],
                                             [*COUNTS, *EXTRA, "path"])

    return count_batch(text)


def features(counts: np.ndarray) -> np.ndarray:
    """Symbols and repeated words per word and capitals per character, on a
    scale that spreads small rates."""
    words, chars, symbols, _, repeats, upper = counts.astype(float).T
    n, c = np.maximum(words, 1), np.maximum(chars, 1)
    return np.log1p(100 * np.column_stack([symbols / n, repeats / n, upper / c]))


@dataclass
class Forest:
    """Complete binary trees of random splits.  ``columns`` and ``cuts`` hold
    the split of each inner node, level by level; ``depths`` the path length
    of each leaf; documents whose mean path is under ``least`` are rejected."""

    columns: np.ndarray
    cuts: np.ndarray
    depths: np.ndarray
    least: float = 0.0

    def paths(self, points: np.ndarray) -> np.ndarray:
        """Mean path length of each point over the trees."""
        total, rows = np.zeros(len(points)), np.arange(len(points))
        inner = self.columns.shape[1]
        for columns, cuts, depths in zip(self.columns, self.cuts, self.depths):
            node = np.zeros(len(points), dtype=np.int64)
            while inner and node[0] < inner:
                node = 2 * node + 1 + (points[rows, columns[node]] >= cuts[node])
            total += depths[node - inner]
        return total / len(self.cuts)


def _unsplit(n: np.ndarray | int) -> np.ndarray:
    """Mean path length of an unsuccessful search among n points."""
    n = np.maximum(n, 2)
    return np.where(n > 2, 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n, 1.0)


def grow(points: np.ndarray, low: np.ndarray, high: np.ndarray, seed: int = 7) -> Forest:
    """An isolation forest over the rows of ``points`` (at least one).  Cuts
    are drawn between ``low`` and ``high``, narrowed by the cuts above, so a
    document far outside the points ends in an empty leaf after few steps even
    where the points themselves do not vary."""
    rng = np.random.default_rng(seed)
    varied = np.flatnonzero(high > low)
    levels = int(np.ceil(np.log2(TREE_ROWS)))
    inner = 2 ** levels - 1
    columns = np.zeros((TREES, inner), dtype=np.int64)
    cuts = np.full((TREES, inner), -np.inf)
    depths = np.zeros((TREES, inner + 1))
    for tree in range(TREES):
        chosen = points[rng.choice(len(points), min(TREE_ROWS, len(points)), replace=False)]
        held = {0: (chosen, 0, low, high)}
        for node in range(inner):
            inside, depth, least, most = held.pop(node)
            right, above, below = np.ones(len(inside), dtype=bool), least, most
            if len(inside) > 1 and varied.size:
                columns[tree, node] = k = rng.choice(varied)
                cuts[tree, node] = cut = rng.uniform(least[k], most[k])
                right, depth = inside[:, k] >= cut, depth + 1
                above, below = least.copy(), most.copy()
                above[k] = below[k] = cut
            held[2 * node + 1] = inside[~right], depth, least, below
            held[2 * node + 2] = inside[right], depth, above, most
        for leaf in range(inner + 1):
            inside, depth, *_ = held[leaf + inner]
            depths[tree, leaf] = depth + (_unsplit(len(inside)) if len(inside) > 1 else 0)
    return Forest(columns, cuts, depths)


def calibrate(forest: Forest, points: np.ndarray, good: np.ndarray) -> Forest:
    """Set the threshold: of those that keep KEEP_GOOD of the good points, the
    one with the best balance of poor points rejected and good points kept."""
    if good.all():
        return forest
    paths = forest.paths(points)
    fine, poor = np.sort(paths[good]), np.sort(paths[~good])
    cuts = np.unique(paths)
    lost = np.searchsorted(fine, cuts) / len(fine)
    gained = np.searchsorted(poor, cuts) / len(poor)
    forest.least = float(cuts[np.argmax(np.where(lost <= 1 - KEEP_GOOD, gained - lost, -1))])
    return forest


def failed(counts: str = "_counts") -> Column:
    """Whether the fixed rules reject a document."""
    n, repeats = F.col(f"{counts}.n_words"), F.col(f"{counts}.n_repeat_words")
    return (n < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * n)


def train(docs: DataFrame, labels: DataFrame) -> Forest | None:
    """A calibrated forest from ``labels`` (doc_id, quality 0 or 1) and their
    texts; None where no good document passes the fixed rules."""
    sample = (labels.filter("quality is not null and doc_id is not null").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(SAMPLE_ROWS))
    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .select("quality", statistics(F.col("text")).alias("_counts")).filter(~failed())
            .select("quality", *(f"_counts.{c}" for c in COUNTS + EXTRA)).limit(SAMPLE_ROWS).toPandas())
    if rows.empty:
        return None
    rows = rows.sort_values(list(rows.columns))  # the same forest whatever the order of arrival
    points = features(rows[COUNTS + EXTRA].to_numpy())
    good = rows["quality"].to_numpy() == 1
    if not good.any():
        return None
    return calibrate(grow(points[good], points.min(0), points.max(0)), points, good)


def judge(docs: DataFrame, forest: Forest | None) -> DataFrame:
    """``docs`` with the counts, ``base_failed`` (by the fixed rules), ``path``
    (the mean path length) and ``kept``; columns of these names are replaced.
    Without a forest the fixed rules decide alone."""

    # One function for the counts and the path, as each would need a Python worker of its own.
    least = forest.least if forest else 0.0
    return (docs.withColumn("_counts", statistics(F.col("text"), forest))
            .withColumns({c: F.col(f"_counts.{c}") for c in COUNTS} | {"base_failed": failed(), "path": F.col("_counts.path")})
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("path") >= least, F.lit(True)))
            .drop("_counts"))
