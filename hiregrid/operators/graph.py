"""Connected components, and groups of postings linked by shared keys.

``component_labels`` alternates two steps over the links: every node hands its
larger neighbours to the least node it knows, then every node hands its
smaller neighbours to the least of them.  Links shorten each time, so even a
long chain ends as a star around its least node after few rounds, however
large the component.  The loop ends when nothing changes.  Each round is
checkpointed; hot nodes are combined before shuffling and split in joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize

ID = "posting_id"
WHITESPACE_EDGES = r"^[\s\p{Z}\x1c-\x1f\x85]+|[\s\p{Z}\x1c-\x1f\x85]+$"


def _clean(c: str):
    return F.lower(F.regexp_replace(F.col(c), WHITESPACE_EDGES, ""))


def repost_link_keys(postings: DataFrame) -> DataFrame:
    """Distinct (posting_id, key) edges: the redirect target without its
    query string, and the trimmed, lower-cased company + title + city."""
    url = F.when(F.col("redirect_url").isNotNull(),
                 F.concat(F.lit("u\u0001"), F.substring_index("redirect_url", "?", 1)))
    has_all = F.col("company").isNotNull() & F.col("title").isNotNull() & F.col("city_query").isNotNull()
    cti = F.when(has_all, F.concat_ws("\u0001", F.lit("c"), _clean("company"), _clean("title"),
                                      _clean("city_query")))
    keys = postings.select(ID, F.array(url, cti).alias("_keys"))
    return (keys.select(ID, F.explode("_keys").alias("key"))
            .filter(F.col("key").isNotNull()).distinct())


def component_labels(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, label) for every node of ``links`` (columns ``a`` and ``b``)
    that is linked with another one; ``label`` is the component's least node."""
    edges = materialize(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("label"))
                        .filter("node != label").distinct())
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "label"))).first()
        if state == seen or state[0] == 0:
            return edges
        seen = state
        both = edges.union(edges.select("label", "node"))
        least = both.groupBy("node").agg(F.least(F.min("label"), F.first("node")).alias("_least"))
        far = (both.join(least, "node").filter("label > node")
               .select(F.col("label").alias("node"), F.col("_least").alias("label")).distinct())
        least = far.groupBy("node").agg(F.min("label").alias("_least"))
        near = far.join(least, "node")
        edges = materialize(near.select("node", F.col("_least").alias("label"))
                            .union(near.filter("label != _least").select("label", "_least")).distinct())


def repost_groups(postings: DataFrame) -> DataFrame:
    """Posting ids in components of two or more, with the component's least
    id as group_id and its size."""
    keyed = materialize(repost_link_keys(postings))
    hubs = keyed.groupBy("key").agg(F.min(ID).alias("_hub"))
    labels = component_labels(keyed.join(hubs, "key"), ID, "_hub")
    members = labels.union(labels.select("label", "label").distinct())
    sizes = members.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return members.join(sizes, "label").select(F.col("node").alias(ID), F.col("label").alias("group_id"), "size")


def company_repost_rate(postings: DataFrame, groups: DataFrame) -> DataFrame:
    """Per company (exact text, NULL left out): distinct postings, how many
    of them fall in repost groups, and that share."""
    named = postings.filter(F.col("company").isNotNull()).select(ID, "company").distinct()
    flagged = named.join(groups.select(ID, F.lit(True).alias("_grouped")), ID, "left")
    return (flagged.groupBy("company").agg(
        F.countDistinct(ID).alias("postings"),
        F.countDistinct(F.when(F.col("_grouped"), F.col(ID))).alias("reposted"))
        .withColumn("rate", F.col("reposted") / F.col("postings")))
