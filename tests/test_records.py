"""Required fields, loose JSON types and the page cap, on hand-made rows."""

import json
from datetime import datetime

from hiregrid.functions.records import number_field, parse_record
from hiregrid.operators import arrivals as A
from builders import Landing, record

T0 = datetime(2024, 1, 8, 2, 0, 0)


def _flags(spark, records):
    land = Landing().run("r1", T0, [("data analyst", "Brinmoor", r) for r in records])
    landed, manifest = land.frames(spark)
    rows = A.split_malformed(A.scan_landed_records(landed, manifest)).orderBy("pos").collect()
    return [(r["posting_id"], r["malformed"]) for r in rows]


def test_required_fields_are_truthy(spark):
    records = [
        json.dumps({"id": 0, "title": "a"}),
        json.dumps({"id": False, "title": "a"}),
        json.dumps({"id": "", "title": "a"}),
        json.dumps({"title": "a"}),
        json.dumps({"id": None, "title": "a"}),
        json.dumps({"id": [], "title": "a"}),
        json.dumps({"id": {}, "title": "a"}),
        json.dumps({"id": 0.0, "title": "a"}),
        json.dumps({"id": "0", "title": "a"}),
        json.dumps({"id": 7, "title": " "}),
        json.dumps({"id": "8", "title": ""}),
        json.dumps({"id": "9", "title": 0}),
        json.dumps({"id": "10"}),
        json.dumps([1, 2]),
        "not json",
        None,
        json.dumps({"id": 12345678901234567890, "title": "big"}),
        json.dumps({"id": True, "title": "t"}),
    ]
    assert _flags(spark, records) == [
        (None, True), (None, True), (None, True), (None, True), (None, True), (None, True),
        (None, True), (None, True), ("0", False), ("7", False), (None, True), (None, True),
        (None, True), (None, True), (None, True), (None, True),
        ("12345678901234567890", False), ("True", False)]


def test_number_and_string_ids_are_one_id(spark):
    assert _flags(spark, [json.dumps({"id": 2, "title": "a"}), json.dumps({"id": "2", "title": "a"})]) \
        == [("2", False), ("2", False)]


def test_loose_types_are_made_safe(spark):
    records = [
        record("1", "t", salary=("12", "NaN"), company=None),
        json.dumps({"id": "2", "title": "t", "company": {}, "salary_min": True, "salary_max": "x"}),
        json.dumps({"id": "3", "title": "t", "company": "Acme", "salary_min": 5,
                    "salary_max": 1.5e3, "category": {"label": 3}, "created": "2024-01-01T00:00:00Z"}),
        json.dumps({"id": "4", "title": "  padded  ", "company": {"display_name": "Ünïcode Co"},
                    "salary_min": "Infinity", "salary_max": " 7 "}),
    ]
    land = Landing().run("r1", T0, [("data analyst", "Brinmoor", r) for r in records])
    landed, manifest = land.frames(spark)
    rows = {r["posting_id"]: r for r in A.normalize_postings(
        A.scan_landed_records(landed, manifest)).collect()}
    assert (rows["1"]["salary_min"], rows["1"]["salary_max"], rows["1"]["company"]) == (12.0, None, None)
    assert (rows["2"]["salary_min"], rows["2"]["salary_max"], rows["2"]["company"]) == (None, None, None)
    assert (rows["3"]["salary_min"], rows["3"]["salary_max"], rows["3"]["company"]) == (5.0, 1500.0, None)
    assert rows["3"]["category"] is None and rows["3"]["created_date"] == "2024-01-01T00:00:00Z"
    assert rows["4"]["title"] == "  padded  " and rows["4"]["company"] == "Ünïcode Co"
    assert rows["4"]["salary_min"] is None and rows["4"]["salary_max"] == 7.0
    assert all(r["currency"] == "INR" and r["title_bucket"] == "data analyst" for r in rows.values())


def test_page_cap_thresholds(spark):
    land = Landing().run("r1", T0, [], counts={0: 0, 1: 50, 2: 51, 3: 100, 4: 101, 5: None},
                         failed=(6,))
    _, manifest = land.frames(spark)
    got = {r["combo_idx"]: (r["calls"], r["kept_pages"], r["truncated"])
           for r in A.page_cap(manifest).collect()}
    assert [got[i] for i in range(7)] == [(1, 1, False), (1, 1, False), (2, 2, False),
                                         (2, 2, False), (2, 2, True), (1, 1, False), (0, 0, False)]


def test_scan_keeps_only_counted_pages_once(spark):
    land = Landing().run("r1", T0, [], counts={0: 40, 1: 80}, failed=(2,))
    rec = record("1", "t")
    land.landed += [
        ("r1", 0, 1, 0, "data analyst", "Brinmoor", 40, rec),
        ("r1", 0, 1, 0, "data analyst", "Brinmoor", 40, rec),      # page landed twice
        ("r1", 0, 2, 0, "data analyst", "Brinmoor", 40, rec),      # page 2 not fetched at 40 hits
        ("r1", 1, 2, 0, "data analyst", "Ashford", 80, rec),  # page 2 fetched at 80 hits
        ("r1", 1, 3, 0, "data analyst", "Ashford", 80, rec),  # beyond the cap
        ("r1", 2, 1, 0, "data analyst", "Larkton", 10, rec),     # failed combination
        ("r2", 0, 1, 0, "data analyst", "Brinmoor", 10, rec),      # run without a manifest
    ]
    landed, manifest = land.frames(spark)
    got = sorted((r["combo_idx"], r["page"]) for r in A.scan_landed_records(landed, manifest).collect())
    assert got == [(0, 1), (1, 2)]


def test_drop_copies_in_every_regime(spark):
    rows = [("r", 0, 1, p, f"rec{p}") for p in range(20)]
    base = spark.createDataFrame(rows, "run_id string, combo_idx bigint, page int, pos int, record string")
    copies = spark.createDataFrame(rows[:5], base.schema)
    for df, limit in ((base, 100), (base.unionByName(copies), 100), (base.unionByName(copies), 2)):
        out = A.drop_copies(df, max_copied_keys=limit)
        assert out.columns == df.columns
        assert sorted(map(tuple, out.collect())) == sorted(rows)


def test_text_after_the_object_and_odd_numbers(spark):
    # Made-up damaged records.
    texts = ['{"a":"12"}', '{"a":"12"} xx', '{"a":1} {"a":2}', '{"a":1},7', '{"a":"12d"}', '{"a":"0x10p1"}', '{"a":" 1e3 "}']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    v = parse_record("t")
    got = df.select("i", v.isNotNull().alias("ok"), number_field(v, "$.a").alias("n")).orderBy("i").collect()
    assert [r.ok for r in got] == [True, False, False, False, True, True, True]
    assert [r.n for r in got] == [12.0, None, None, None, None, None, 1000.0]
