"""Named queries over a corpus folder: each applies one operation to a whole
table and derives checkable columns from its output."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (bpe, chat, collocations, jaccard_join, lexical_search, line_dedup, mixing, pii, quality, search,
               secret_scan, sharding, spans, toxicity)
from .tables import read


def vocabulary() -> bpe.Ranks:
    """The multilingual byte-level vocabulary in the folder TOKENIZER_DIR."""
    return bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again: the number of tokens and
    digests of the token ids and of the decoded bytes."""
    ranks = vocabulary()
    docs = bpe.decode(bpe.encode(read(spark, folder, "documents").select("doc_id", "text"), ranks), ranks)
    return docs.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality statistics of every document and whether it is kept."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    judged = quality.judge(docs, quality.train(docs, read(spark, folder, "labels")))
    return judged.select("doc_id", *quality.COUNTS, "base_failed", "kept")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document.  A fifth of the documents is held out of
    the lexicon's training, to measure it."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    lexicon = toxicity.train(docs, read(spark, folder, "labels").filter(~held_out))
    return toxicity.score(docs, lexicon).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For each embedding whose id is divisible by 50, the five others of the
    highest inner product, on components in 256ths."""
    vectors = read(spark, folder, "embeddings").select("vec_id", search.whole(F.col("embedding"), 256).alias("vector"))
    return search.top_k(vectors, F.col("id") % 50 == 0)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles agree to four fifths."""
    return jaccard_join.near_duplicates(read(spark, folder, "documents"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document, freed of passages that an earlier one holds as well."""
    return line_dedup.remove_repeated_passages(read(spark, folder, "documents"))


def documents_in_target_mix(spark: SparkSession, folder: str) -> DataFrame:
    """A sample of the documents with flatter shares of sources, languages and topics."""
    docs = read(spark, folder, "documents")
    text = F.col("text")
    return (mixing.sample(docs.withColumns({"topic": mixing.topic(text), "tokens": mixing.tokens(text)}))
            .select("doc_id", "source", "lang", "topic", "tokens", "probability"))


def documents_in_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in one of 24 shards of the same number of rows;
    documents of the same text share a shard where they fit in one."""
    text = F.coalesce("text", F.lit(""))
    rows = read(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"))
    return sharding.deal(rows, F.array("text_hash"), 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words stand together more often than chance."""
    return collocations.collocations(read(spark, folder, "documents"), F.col("lang"), F.col("text"))


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """For each benchmark item the ten documents that match its terms best."""
    return lexical_search.rank(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the known forms, a digest of their
    positions, and all positions."""
    found = secret_scan.find_secrets(read(spark, folder, "documents").select("doc_id", "text"))
    known, kinds = F.col("known"), secret_scan.KINDS
    return found.select("doc_id", *(spans.count(known, kind).alias(f"n_{kind}") for kind in kinds[:3]),
                        F.sha2(spans.joined(known, kinds), 256).alias("base_sha256"),
                        spans.joined(F.col("secrets"), kinds).alias("spans"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of the checked kinds, a digest
    of their positions, and all positions."""
    found = pii.find_personal_data(read(spark, folder, "documents").select("doc_id", "text"))
    checked, kinds = F.col("checked"), pii.KINDS
    return found.select("doc_id", *(spans.count(checked, kind).alias(f"n_{kind}") for kind in kinds[:4]),
                        F.sha2(spans.joined(checked, kinds), 256).alias("base_sha256"),
                        spans.joined(F.col("personal"), kinds).alias("spans"))


def conversation_texts(conversations: DataFrame) -> DataFrame:
    """Every conversation formatted for training.  All columns are read back
    from the formatted text: its turns and the text that a model learns."""
    made = chat.format_conversations(chat.in_sequence(conversations))
    turns, learned = chat.turns(F.col("formatted")), chat.learned_text(F.col("formatted"), F.col("learned"))
    lines = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return made.select(F.col("tree").alias("conv_id"), F.size(turns).cast("bigint").alias("n_turns"),
                       F.sha2(lines, 256).alias("turns_sha256"), F.length(learned).cast("bigint").alias("loss_chars"),
                       F.sha2(learned, 256).alias("loss_sha256"),
                       F.length("formatted").cast("bigint").alias("formatted_chars"))
