"""Small landing tables built by the tests.  The job records below are made
up for the tests; they only follow the shape of landed search results."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

MANIFEST_DDL = ("run_id string, pulled_at timestamp, combo_idx bigint, title_bucket string, "
                "city_query string, title_rank int, city_rank int, total_count bigint, "
                "failed boolean, landed_at timestamp")
LANDED_DDL = ("run_id string, combo_idx bigint, page int, pos int, title_bucket string, "
              "city_query string, page_count bigint, record string")
POSTINGS_DDL = ("posting_id string, title string, company string, location string, "
                "salary_min double, salary_max double, currency string, category string, "
                "contract_type string, created_date string, pulled_at timestamp, "
                "description string, redirect_url string, title_bucket string, city_query string")
PAIRS_DDL = "posting_id string, skill string"
DICT_DDL = "skill string, ordinal int, forms array<string>"

TITLES = ["data analyst", "business analyst"]
CITIES = ["Brinmoor", "Ashford", "Larkton", "Harwick", "Westmere"]


def combo(title: str, city: str) -> int:
    return TITLES.index(title) * len(CITIES) + CITIES.index(city)


def record(id_=None, title=None, description=None, salary=(None, None), company="Acme", **extra):
    rec = {"title": title, "description": description, "salary_min": salary[0],
           "salary_max": salary[1], "company": {"display_name": company},
           "location": {"display_name": "Somewhere"}}
    if id_ is not None:
        rec["id"] = id_
    rec.update(extra)
    return json.dumps(rec, ensure_ascii=False)


class Landing:
    """Accumulates manifests and landed slots of hand-made runs."""

    def __init__(self):
        self.manifest = []
        self.landed = []

    def run(self, run_id: str, pulled_at: datetime, slots, landed_after=timedelta(minutes=5),
            counts=None, failed=()):
        """``slots``: list of (title, city, record_json) in arrival order;
        every combination of the grid gets a manifest row."""
        counts = counts or {}
        for t in TITLES:
            for c in CITIES:
                idx = combo(t, c)
                self.manifest.append((run_id, pulled_at, idx, t, c, TITLES.index(t),
                                      CITIES.index(c), counts.get(idx, 10), idx in failed,
                                      pulled_at + landed_after))
        pos = {}
        for t, c, rec in slots:
            idx = combo(t, c)
            p = pos.get(idx, 0)
            pos[idx] = p + 1
            self.landed.append((run_id, idx, 1, p, t, c, 10, rec))
        return self

    def frames(self, spark):
        return (spark.createDataFrame(self.landed, LANDED_DDL),
                spark.createDataFrame(self.manifest, MANIFEST_DDL))


def dictionary(spark, entries):
    return spark.createDataFrame([(s, i + 1, forms) for i, (s, forms) in enumerate(entries)],
                                 DICT_DDL)


def empty_postings(spark):
    return spark.createDataFrame([], POSTINGS_DDL)


def empty_pairs(spark):
    return spark.createDataFrame([], PAIRS_DDL)
