"""Shards of equal size on small made-up tables."""

from collections import defaultdict

from pyspark.sql import functions as F

from hiregrid.llm import queries, sharding


def dealt(rows, shards):
    by_shard = defaultdict(list)
    for row in sharding.deal(rows, F.col("links"), shards).collect():
        by_shard[row["shard"]].append(row)
    assert all(sorted(r["slot"] for r in found) == list(range(len(found))) for found in by_shard.values())
    return by_shard


def test_equal_counts_and_whole_groups(spark):
    """Groups of one to seven documents, one of 150 that is larger than a shard, and rows without links."""
    links, size = [], 0
    while len(links) < 700:
        size = size % 7 + 1
        links += [[len(links)]] * size
    links += [[-1]] * 150 + [None, [], [None]]
    rows = spark.createDataFrame(list(enumerate(links)), "row int, links array<bigint>").repartition(5)
    shards = dealt(rows, 8)
    assert {len(found) for found in shards.values()} <= {len(links) // 8, len(links) // 8 + 1}
    assert sorted(r["row"] for found in shards.values() for r in found) == list(range(len(links)))
    places = defaultdict(set)
    for shard, found in shards.items():
        for r in found:
            places[str(r["links"])].add(shard)
    groups = {str(x) for x in links if links.count(x) > 1 and x != [-1]}
    # Nearly every row is linked here, so equal counts must cut some groups.
    assert sum(len(places[g]) == 1 for g in groups) >= 0.75 * len(groups)
    assert len(places["[-1]"]) < 8


def test_chains_of_links_stay_close(spark):
    """Documents that share a link only with the next one: most of them stand with a neighbour."""
    rows = spark.createDataFrame([(i, [i, i + 1] if i % 10 else [i + 1]) for i in range(200)], "row int, links array<bigint>")
    place = {r["row"]: shard for shard, found in dealt(rows, 4).items() for r in found}
    assert sum(place[i] == place[i + 1] for i in range(199)) > 90  # 50 by chance


def test_few_and_no_rows(spark):
    assert dealt(spark.createDataFrame([], "row int, links array<bigint>"), 3) == {}
    few = dealt(spark.createDataFrame([(1, [1]), (1, [1])], "row int, links array<bigint>"), 24)
    assert sum(len(found) for found in few.values()) == 2 and all(len(found) == 1 for found in few.values())


def test_columns_of_the_query(spark, odd):
    out = queries.documents_in_shards(spark, odd)
    assert out.columns == ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    counts = [r["count"] for r in out.groupBy("shard").count().collect()]
    assert len(counts) == 24 and max(counts) - min(counts) <= 1
