"""A training corpus from raw documents, in five stages.

Each stage takes the documents that the one before it kept and returns a
DataFrame with the same columns; the last one adds the tokens.  ``run`` writes
every stage's result to shared storage as Parquet and reads it again, so a
lost executor or a later stage never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiregrid.llm import bpe, jaccard_join, line_dedup, mixing, quality
from hiregrid.llm.queries import vocabulary
from hiregrid.llm.tables import read
from hiregrid.session import new_scratch_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Documents of which repeated passages made up this part of the words go whole.
MOST_REPEATED = 0.8


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    forest = quality.train(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"))
    return quality.judge(docs, forest).filter("kept").select(*COLUMNS)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take repeated passages out of the texts.  A document that consisted
    mostly of them goes: what is left of a near copy are fragments, too unlike
    the first copy to be found by a comparison of whole texts."""
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    left = line_dedup.remove_repeated_passages(docs.withColumn("words", words))
    return (left.filter(F.col("words") - words < MOST_REPEATED * F.col("words"))
            .withColumn("n_chars", F.length("text").cast("bigint")).select(*COLUMNS))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    found = jaccard_join.near_duplicates(docs)
    others = found.filter("doc_id != component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the documents towards flatter shares of sources, languages and topics."""
    text = F.col("text")
    return mixing.sample(docs.withColumns({"topic": mixing.topic(text), "tokens": mixing.tokens(text)})).select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the packed token ids and their offsets in the text."""
    return bpe.encode(docs, vocabulary())


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_repeated_passages),
    ("n-gram Jaccard join", keep_one_of_near_duplicates),
    ("mixing sources to target weights", mix_sources),
    ("byte-level BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; the result stays in a new
    folder under ``spark.checkpoint.dir``, beside each stage's own."""
    docs = read(spark, sf_dir, "documents")
    folder = new_scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(path := f"{folder}/{number}")
        docs = spark.read.parquet(path)
    return docs
