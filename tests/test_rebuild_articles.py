"""The rebuilt article table holds the newest delivery of each article."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from quire.plans.ingest import rebuild_articles
from quire.sources import landing
from quire.sources.tables import read_table


def body(*docs, **more):
    return json.dumps({"response": {"docs": list(docs)}, **more})


def test_newest_delivery_wins_whole(spark):
    day = [dt.datetime(2024, 1, d) for d in range(1, 5)]
    doc = lambda key, **fields: {"_id": key, **fields}
    # Made-up deliveries.
    rows = [
        ("archives/a.json", "archives", day[0], body(doc("1", source="old", abstract="kept only here"), doc("2", source="x"))),
        ("articles/b.json", "articles", day[1], body(doc("1", source="new"), {"source": "no id"})),
        ("archives/c.json", "archives", day[2], body(doc("3", source="first"), doc("3", source="later place"))),
        # Same name and time: the greater body wins.
        ("archives/d.json", "archives", day[2], body(doc("4", source="b"))),
        ("archives/d.json", "archives", day[2], body(doc("4", source="a"))),
        # Same time: the greater file name wins.
        ("archives/e.json", "archives", day[2], body(doc("4", source="greater name"))),
        ("archives/a.json", "archives", day[3], body(doc("2", source="delivered again"))),
        ("archives/f.json", "archives", day[3], '{"response": '),
        ("books/g.json", "books", day[3], body(doc("5"))),
    ]
    files = spark.createDataFrame(rows, "file_name string, collection string, arrived_at timestamp, body string")
    got = {r.article_id: (r.source, r.abstract, r.file_name) for r in landing.newest_articles(files).collect()}
    assert got == {"1": ("new", None, "articles/b.json"), "2": ("delivered again", None, "archives/a.json"),
                   "3": ("later place", None, "archives/c.json"), "4": ("greater name", None, "archives/e.json")}
    pair = landing.newest_articles(files.filter("file_name = 'archives/d.json'")).collect()
    assert [r.source for r in pair] == ["b"]


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_rebuild_matches_plain_reading(spark, sample, scratch_dir):
    from tests.conftest import data_dir
    base = data_dir(sample)
    newest, failed = {}, 0
    for f in read_table(spark, base, "landing_files").filter("collection != 'books'").collect():
        try:
            docs = (json.loads(f.body).get("response") or {}).get("docs") or []
        except ValueError:
            docs = []
        docs = [docs] if isinstance(docs, dict) else docs
        failed += not docs
        for place, d in enumerate(docs):
            key = (f.arrived_at, f.file_name, f.body, place)
            if d.get("_id") is not None and key > newest.get(d["_id"], ((dt.datetime.min,), None))[0]:
                newest[d["_id"]] = (key, d)
    got = rebuild_articles(spark, base, scratch_dir).collect()
    assert len(got) == len(newest)
    for r in got:
        key, d = newest[r.article_id]
        assert (r.arrived_at, r.file_name) == key[:2]
        assert (r.pub_date, r.section_name, r.word_count, r.abstract) == tuple(
            d.get(c) for c in ("pub_date", "section_name", "word_count", "abstract"))
        assert len(r.keywords or []) == len(d.get("keywords") or [])
    assert spark.read.parquet(f"{scratch_dir}/quarantine").count() == failed
