"""Every operator on small made-up tables with nulls, repeats, empty texts and extra columns."""

import math
import random
import re
import string

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hiregrid.llm import bpe, chat, jaccard_join, line_dedup, mixing, pii, quality, search, secret_scan, spans, toxicity

LONG = " ".join(f"word{i}" for i in range(60))
# Made-up rows; the password, the addresses and the numbers belong to nobody.
ROWS = [
    (1, LONG, "en", "a", 0), (2, LONG + " more", "en", "a", 0), (3, LONG, "en", "b", 0), (3, LONG, "en", "b", 0),
    (4, None, None, None, None), (5, "", "de", "a", 0), (None, "no id here", "de", "a", 0),
    (6, 'password = "Zx81kQpL0vNm" and joe@mail.example.com, 4111 1111 1111 1111', "de", "b", 0),
]
SCHEMA = "doc_id bigint, text string, lang string, source string, score int"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


def test_near_duplicates(docs):
    found = {(r.doc_id, r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(docs).collect()}
    assert found == {(1, 56, 1), (2, 57, 1), (3, 56, 1), (4, 0, 4), (5, 0, 5), (None, 1, None), (6, 5, 6)}
    assert jaccard_join.near_duplicates(docs.limit(0)).count() == 0


def test_similarity_limit_is_exact(spark):
    """Sets of 40 shingles of which 36, 35 or 32 are shared: 36/44 and over links."""
    words = [f"w{i}" for i in range(44)]
    rows = [(0, " ".join(words))] + [(k, " ".join(words[:44 - k] + [f"x{k}{i}" for i in range(k)])) for k in (4, 5, 8)]
    found = jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"))
    labels = {r.doc_id: r.component_id for r in found.collect()}
    assert labels == {0: 0, 4: 0, 5: 5, 8: 8}


def test_repeated_passages(spark, docs):
    passage = ". ".join(f"these made up words are number {i}" for i in range(12)) + ". "
    rows = [(1, "First. " + passage + "End."), (2, "Second one. " + passage + "Other end."), (3, None), (None, passage)]
    given = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("row", F.lit("own"))
    out = {r.doc_id: r.text for r in line_dedup.remove_repeated_passages(given).collect()}
    assert out[1] == rows[0][1] and out[3] is None and out[None] == passage
    assert out[2].startswith("Second one. ") and len(out[2]) < 0.4 * len(rows[1][1])
    assert out[2].split() == "Second one. Other end.".split()
    assert line_dedup.remove_repeated_passages(docs).count() == len(ROWS)


def test_repeated_rows_count_once(spark):
    """Made-up rows that come several times, with a passage that two documents share."""
    passage = ". ".join(f"these made up words are number {i}" for i in range(12)) + ". "
    rows = [(1, "First. " + passage + "End."), (2, "Second one. " + passage + "Other end.")] * 5
    out = line_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3))
    assert sorted((r.doc_id, r.text.split()) for r in out.collect()) == (
        [(1, rows[0][1].split())] * 5 + [(2, "Second one. Other end.".split())] * 5)


def test_short_passages_go_whole(spark):
    """Passages of made-up words, cut in the middle of a clause at both ends."""
    def words(name, n):
        return " ".join(f"{name}{i}" + "," * (i % 6 == 5) for i in range(n))

    rows = [(100 * copy + k, f"{words(f'x{copy}{k}v', 9)} {words(f'p{k}w', 52)} {words(f'y{copy}{k}v', 9)}")
            for copy in (0, 1) for k in range(40)]
    out = dict(line_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect())
    assert all(out[k] == text for k, text in rows[:40])
    assert all(out[k].split() == text.split()[:9] + text.split()[-9:] for k, text in rows[40:])


def test_near_copies_leave_no_fragments(spark):
    """Made-up documents: a text, a copy with one clause changed, and one that quotes half of it."""
    clauses = [" ".join(f"c{i}w{k}" for k in range(8)) + ", " for i in range(12)]
    own = " ".join(f"own{k}" for k in range(60))
    texts = ["".join(clauses), "".join([*clauses[:6], "now this one is new, ", *clauses[7:]]), "".join(clauses[:6]) + own]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint")
    out = {r.doc_id: r.text for r in corpus_pipeline.remove_repeated_passages(spark, docs, "").collect()}
    assert out[0] == texts[0] and out[2].strip() == own and set(out) == {0, 2}


def test_quality_and_toxicity_without_labels(spark, docs):
    none = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    judged = quality.judge(docs, quality.train(docs, none))
    assert {r.doc_id for r in judged.filter("kept").collect()} == {1, 2, 3}
    assert toxicity.score(docs, toxicity.train(docs, none)).filter("score < 0.5").count() == len(ROWS)


def test_quality_takes_one_python_step(docs, capsys):
    """Every further step keeps a Python worker of its own in memory."""
    labels = docs.filter("doc_id is not null").select("doc_id", F.lit(1).alias("quality"))
    judged = quality.judge(docs, quality.train(docs, labels))
    judged.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert judged.filter("path is not null").count() == len(ROWS)


def test_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [1.0, 0.0]), (3, None), (4, [None, 1.0]), (5, [float("nan"), 1.0]),
            (6, [-1.0, 0.0]), (6, [-1.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, v array<double>")
    found = search.top_k(vectors.select("vec_id", search.whole(F.col("v"), 256).alias("vector")), F.col("id") == 0)
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(0, 1, 2, 65536), (0, 2, 1, 32768), (0, 3, 6, -65536)]


def test_shares_meet_their_targets(spark):
    cells = [("a", "en", "x", 900), ("a", "de", "x", 50), ("b", "en", "x", 100), ("b", "de", None, 100)]
    table = spark.createDataFrame(cells, "source string, lang string, topic string, tokens bigint")
    raked = mixing.rake(table, {"source": {"a": 1, "b": 1}, "lang": {"en": 3, "de": 2}, "topic": None}).toPandas()
    assert abs(raked[raked.source == "a"].weight.sum() - 0.5) < 0.02
    assert mixing.sample(table.withColumn("doc_id", F.lit(1)).limit(0)).count() == 0


def test_rare_values_leave_the_sample_its_size(spark):
    rows = [(i, "ab"[i % 2], "en", "x", 100) for i in range(2000)] + [(2000, None, None, "x", 1), (2001, "c", "en", "x", 5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, lang string, topic string, tokens bigint")
    for kept in (0.6, 1.0):
        found = {r.doc_id: r.probability for r in mixing.sample(docs, kept=kept).collect()}
        assert abs(len(found) / len(rows) - kept) < 0.05 and found[2000] > 0.99 and found[2001] > 0.99


def test_secrets(docs):
    found = secret_scan.find_secrets(docs).filter("size(secrets) > 0").collect()
    assert [(r.doc_id, [(s.kind, s.value) for s in r.secrets]) for r in found] == [
        (6, [("assign", 'password = "Zx81kQpL0vNm')])]


def test_personal_data(docs):
    found = pii.find_personal_data(docs).filter("size(checked) > 0").collect()
    assert [(s.kind, s.value) for s in found[0].checked] == [
        ("email", "joe@mail.example.com"), ("card", "4111 1111 1111 1111")] and len(found) == 1


def test_match_positions(spark):
    # Made-up text with letters outside the basic plane and matches side by side.
    text = "😀a@b.c_d@e.f é a@b.c" + "x" * 50_000
    row = spark.createDataFrame([(text,)], "text string").select(
        spans.matches(F.col("text"), pii.PATTERNS["email"], "email").alias("found")).first()
    plain = re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)
    assert [(s.start, s.end) for s in row.found] == [m.span() for m in plain]


def test_reply_trees(spark):
    marks = "\\### a: </turn>\n#### \\"  # made up to look like the template's own marks
    rows = [(1, 1, None, "user", marks, 0.0), (1, 2, 1, "assistant", "worse", 0.1), (1, 3, 1, "assistant", marks, 0.9),
            (1, 4, 3, "us:er", None, 0.5), (2, 1, 9, "user", "orphan", None), (3, 1, 2, "user", "circle", 0.0),
            (3, 2, 1, "user", "circle", 0.0)]
    messages = spark.createDataFrame(rows, "tree int, node bigint, parent bigint, role string, text string, score double")
    out = {(r.tree, r.branch): r for r in chat.format_conversations(messages, best=2).select(
        "tree", "branch", chat.turns(F.col("formatted")).alias("turns"),
        chat.learned_text(F.col("formatted"), F.col("learned")).alias("learned")).collect()}
    assert [tuple(t) for t in out[1, 1].turns] == [("user", marks), ("assistant", marks), ("us:er", "")]
    assert out[1, 1].learned == marks and out[1, 2].learned == "worse" and set(out) == {(1, 1), (1, 2), (2, 1)}


def test_long_random_strings_take_linear_time(spark):
    """A made-up inline image of 200,000 characters; the time for it would be hours if it grew with the square."""
    draw = random.Random(3)
    image = "".join(draw.choices(string.ascii_letters + string.digits, k=200_000))
    rows = spark.createDataFrame([(1, f"data {image} end"), (2, "a" * 200_000)], "doc_id int, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in secret_scan.find_secrets(rows).collect()}
    assert found == {1: [("entropy", 5, 200_005)], 2: found[2]} and [s[0] for s in found[2]] == ["hex"]


def test_entropy_equals_a_plain_count(spark):
    """Made-up strings of few and many different characters."""
    draw = random.Random(4)
    texts = ["".join(draw.choices("abcdef0123456789XYZ"[:draw.randrange(1, 20)], k=draw.randrange(1, 80))) for _ in range(60)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    size = secret_scan.WINDOW

    def plain(text):
        windows = [text[i:i + size] for i in range(len(text) - size + 1)]
        return max((-sum(w.count(c) / size * math.log2(w.count(c) / size) for c in set(w)) for w in windows), default=0)

    for text, found in rows.select("text", secret_scan.highest_entropy(F.col("text"))).collect():
        assert abs(found - plain(text)) < 1e-9


def test_groups_equal_those_of_all_pairs(spark, monkeypatch):
    """Made-up documents in chains: each a copy of an earlier one with a few words changed, so that
    similarities lie on both sides of the limit.  Small tiles and parts let every pass run."""
    monkeypatch.setattr(jaccard_join, "SMALL_TILE", 2)
    monkeypatch.setattr(jaccard_join, "TILE_ROWS", 16)
    draw = random.Random(5)
    texts = [[f"t{k}w{i}" for i in range(draw.randrange(20, 120))] for k in range(8)]
    while len(texts) < 240:
        copy = list(draw.choice(texts))
        for _ in range(draw.randrange(1, 4)):
            copy[draw.randrange(len(copy))] = f"x{draw.randrange(10 ** 6)}"
        texts.append(copy)
    sets = [{tuple(t[i:i + 5]) for i in range(len(t) - 4)} for t in texts]
    least = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and least[a] != least[b]:
                low, high = sorted((least[a], least[b]))
                least = [low if x == high else x for x in least]
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    found = {r.doc_id: r.component_id for r in jaccard_join.near_duplicates(rows).collect()}
    assert found == dict(enumerate(least)) and 8 < len(set(least)) < 200


def test_many_rows_keep_their_own_tokens(spark):
    ranks = {bytes([b]): b for b in range(256)}
    docs = spark.range(0, 2500, 1, 1).selectExpr("id", "if(id % 7 = 0, null, string(id)) as text")
    for row in bpe.decode(bpe.encode(docs, ranks), ranks).collect():
        assert bytes(row.decoded) == (row.text or "").encode()
