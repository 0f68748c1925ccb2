"""Sinks round-trip their values."""

import glob
import os
import tempfile
from datetime import datetime

from hiregrid.sources import sinks


def test_csv_round_trip(spark):
    # Made-up values chosen to stress quoting, padding and number formats.
    rows = [("a,b", 'say "hi"', "  padded  ", 12_000_000.0, None),
            ("naïve café", "line\nbreak", "", 0.5, "x")]
    ddl = "a string, b string, c string, d double, e string"
    df = spark.createDataFrame(rows, ddl)
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    assert sinks.write_csv(df, path) == 2
    back = sinks.read_csv(spark, path, df.schema).collect()
    got = sorted(tuple(r) for r in back)
    want = sorted([("a,b", 'say "hi"', "  padded  ", 12_000_000.0, None),
                   ("naïve café", "line\nbreak", "", 0.5, "x")])
    assert got == want
    text = "".join(open(p, encoding="utf-8", newline="").read() for p in
                   glob.glob(path + "/part-*.csv"))
    assert text.startswith("a,b,c,d,e\n")
    assert '"say ""hi"""' in text


def test_archive_round_trip_and_rewrite(spark):
    at = datetime(2024, 1, 8, 2, 0, 0, 123456)
    rows = [("r1", at, 0, "data analyst", "Brinmoor", 1, 0, '{"id": "1", "title": "Über – analyst"}'),
            ("r1", at, 0, "data analyst", "Brinmoor", 1, 1, None)]
    df = spark.createDataFrame(rows, "run_id string, pulled_at timestamp, combo_idx bigint, "
                                     "title_bucket string, city_query string, page int, pos int, "
                                     "record string")
    path = tempfile.mkdtemp(prefix="archive-") + "/a"
    sinks.write_archive(df, path)
    sinks.write_archive(df, path)
    back = sorted(tuple(r) for r in sinks.read_archive(spark, path).collect())
    assert back == sorted(tuple(r) for r in df.collect())


def test_run_log_round_trip(spark):
    at = datetime(2024, 1, 8, 2, 0, 0, 123456)
    df = spark.createDataFrame([(at, 12, 140, 41, 96, 3, 15, 2, "20240108_020000")],
                               sinks.RUN_LOG_SCHEMA)
    path = tempfile.mkdtemp(prefix="log-") + "/log"
    sinks.write_run_log(df, path)
    sinks.write_run_log(df, path)
    back = sinks.read_run_log(spark, path).collect()
    assert len(back) == 1 and back[0]["run_timestamp"] == at and back[0]["postings_fetched"] == 140
    text = open(glob.glob(path + "/run_id=*/part-*.csv")[0]).read()
    assert "2024-01-08T02:00:00.123456+00:00" in text


def test_document_archive_replays_to_the_same_postings(spark):
    # Made-up weekly runs, archived one JSON document per run, as an older
    # loader wrote them: the grid in search order and the fetched records
    # in fetch order, each tagged with the search that found it.
    import json
    import os
    import sys

    sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))
    from builders import Landing, dictionary, empty_pairs, empty_postings, record
    from hiregrid.functions.skills import load_dictionary
    from hiregrid.plans import jobs
    from hiregrid.sources.store import PostingStore

    da, ba = "data analyst", "business analyst"
    runs = {
        "2024-01-08T02:00:00.000001+00:00": [
            (da, "Brinmoor", record("1", "SQL dev", None)), (da, "Brinmoor", None),
            (ba, "Westmere", record("2", "BA", "Python")), (ba, "Westmere", record("1", "BA copy", None))],
        "2024-01-15T02:00:00.000002+00:00": [
            (da, "Brinmoor", record("3", "x", None)), (ba, "Westmere", record("2", "again", None))],
    }
    folder = tempfile.mkdtemp(prefix="docs-")
    land = Landing()
    for i, (stamp, slots) in enumerate(runs.items()):
        results = []
        for title, city, rec in slots:
            if rec is None:
                results.append(None)
                continue
            tagged = json.loads(rec)
            tagged.update({"_title_bucket": title, "_city_query": city})
            results.append(tagged)
        doc = {"run_timestamp": stamp,
               "combinations": [{"title": t, "city": c} for t in (da, ba)
                                for c in ("Brinmoor", "Ashford", "Larkton", "Harwick", "Westmere")],
               "results": results}
        with open(os.path.join(folder, f"run_{i}.json"), "w", encoding="utf-8") as fh:
            json.dump(doc, fh, ensure_ascii=False, indent=2)
        when = datetime.fromisoformat(stamp).replace(tzinfo=None)
        land.run(when.strftime("%Y%m%d_%H%M%S"), when,
                 [(t, c, r if r is not None else None) for t, c, r in slots])

    arrivals, manifest = sinks.read_document_archive(spark, folder)
    got = sorted((r["run_id"], r["combo_idx"], r["page"], r["pos"]) for r in arrivals.collect())
    assert got == [("20240108_020000", 0, 1, 0), ("20240108_020000", 0, 1, 1),
                   ("20240108_020000", 9, 1, 0), ("20240108_020000", 9, 1, 1),
                   ("20240115_020000", 0, 1, 0), ("20240115_020000", 9, 1, 0)]

    entries = load_dictionary(dictionary(spark, [("SQL", ["SQL"]), ("Python", ["Python"])]))
    replayed = PostingStore.scratch(spark, "doc-replay", empty_postings(spark), empty_pairs(spark))
    jobs.rebuild_from_archive(replayed, arrivals, manifest, entries)
    landed, landed_manifest = land.frames(spark)
    direct = PostingStore.scratch(spark, "doc-direct", empty_postings(spark), empty_pairs(spark))
    jobs.load_runs(direct, landed, landed_manifest, entries)
    cols = ["posting_id", "title", "pulled_at", "title_bucket", "city_query"]
    assert sorted(map(tuple, replayed.postings().select(*cols).collect())) == \
        sorted(map(tuple, direct.postings().select(*cols).collect()))
    assert sorted(map(tuple, replayed.pairs().collect())) == sorted(map(tuple, direct.pairs().collect()))


def test_archive_takes_less_room_than_its_text(spark):
    record = '{"id": "1", "title": "Analyst", "description": "' + "made-up text " * 2000 + '"}'
    df = spark.createDataFrame([(None, 0, "data analyst", "Brinmoor", 1, 0, record, "r1")], sinks.ARCHIVE_SCHEMA)
    path = tempfile.mkdtemp(prefix="archive-") + "/a"
    sinks.write_archive(df, path)
    files = glob.glob(path + "/run_id=r1/part-*")
    assert files and sum(os.path.getsize(f) for f in files) < len(record) / 5
    assert sinks.read_archive(spark, path).first()["record"] == record
