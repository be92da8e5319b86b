"""Landing-file loading checked against a plain-Python reading of each file."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from quire.plans import ingest
from quire.sources import landing
from quire.sources.tables import read_table
from quire.streaming import ingest as landing_stream


def expected_audit(collection: str, body: str) -> tuple[int, int]:
    """(code, rows) of one file, by reading it with the json module."""
    try:
        doc = json.loads(body)
    except ValueError:
        return 100, 0
    if collection == "books":
        payload = doc.get("results") if isinstance(doc, dict) else None
        if not isinstance(payload, dict) or not payload:
            return 200, 0
        if "lists" not in payload:
            return 220, 0
        return 0, len(payload["lists"] or [])
    response = doc.get("response") if isinstance(doc, dict) else None
    docs = response.get("docs") if isinstance(response, dict) else None
    if docs is None or docs == []:
        return 200, 0
    return 0, (len(docs) if isinstance(docs, list) else 1)


def expected_articles(file_name: str, body: str):
    docs = json.loads(body)["response"]["docs"]
    for d in docs if isinstance(docs, list) else [docs]:
        head = d.get("headline") or {}
        yield (file_name, d.get("_id"), d.get("pub_date"), d.get("section_name"),
               d.get("word_count"), head.get("main"), len(d.get("keywords") or []))


# Made-up landing files covering each result code.
FAKE_DOC = {"_id": "news://article/x1", "pub_date": "2024-02-29T00:00:00+0000",
            "section_name": "World ", "word_count": 12, "subsection_name": "dropped",
            "headline": {"main": "H", "print_headline": "P"},
            "keywords": [{"name": "subject", "value": "V", "rank": 21, "major": "N"}],
            "byline": {"original": "By A"}, "multimedia": []}
FAKE_FILES = [
    ("archives/a.json", "archives", json.dumps({"response": {"docs": [FAKE_DOC, FAKE_DOC]}})),
    ("archives/b.json", "archives", json.dumps({"response": {"docs": FAKE_DOC}})),
    ("archives/c.json", "archives", json.dumps({"response": {"docs": []}})),
    ("archives/d.json", "archives", json.dumps({"status": "ERROR"})),
    ("archives/e.json", "archives", '{"response": {"docs": [{"_id": "tr'),
    ("articles/f.json", "articles", json.dumps({"response": {"docs": None}})),
    ("books/g.json", "books", json.dumps({"results": {"published_date": "2024-01-07",
                                                      "lists": [{"list_id": 3, "books": []}]}})),
    ("books/h.json", "books", json.dumps({"results": {"published_date": "2024-01-07"}})),
    ("books/i.json", "books", json.dumps({"results": {"published_date": "2024-01-07",
                                                      "lists": []}})),
    ("books/j.json", "books", json.dumps({"results": {}})),
    ("books/k.json", "books", "[]"),
]


def fake_landing(spark):
    at = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(f, c, at, b) for f, c, b in FAKE_FILES],
                                 "file_name string, collection string, arrived_at timestamp, "
                                 "body string")


def test_codes_on_made_up_files(spark):
    parsed = landing.parse_landing(fake_landing(spark))
    got = {r.file_name: (r.code, r.rows_loaded) for r in parsed.collect()}
    want = {f: expected_audit(c, b) for f, c, b in FAKE_FILES}
    assert got == want


# Made-up bodies that are nearly JSON.
NEARLY_JSON = ["{},", "{}]", "{}],[1", '5,6],["x"', "{} {}", "", " ", "{'a': 1}", '{"a": NaN}', '{"a": -Infinity}', "{a: 1}", '{"a": 01}', "nul"]


def test_bodies_that_are_nearly_json_load_nothing(spark, scratch_dir):
    good = '{"response": {"docs": [{"_id": "x"}]}}'
    bodies = [good + text for text in ("]", "],[1", ",", "{", " 1")] + [good.replace('"x"', "NaN"), *NEARLY_JSON]
    at = dt.datetime(2024, 1, 1)
    files = spark.createDataFrame([(f"archives/{k}", "archives", at, body) for k, body in enumerate([*bodies, f" {good}\n"])],
                                  "file_name string, collection string, arrived_at timestamp, body string")
    files.write.parquet(f"{scratch_dir}/landing_files.parquet")
    audit = ingest.landing_file_audit(spark, scratch_dir).collect()
    assert sorted(r["code"] for r in audit) == [0] + [100] * len(bodies)
    assert [r["article_id"] for r in ingest.load_archive_files(spark, scratch_dir).collect()] == ["x"]
    assert ingest.rebuild_articles(spark, scratch_dir).count() == 1
    assert sorted(r["code"] for r in landing_stream.stream_landing_ingest(spark, scratch_dir).collect()) == [0] + [100] * len(bodies)


def test_integers_written_with_a_point(spark):
    # Made-up docs.
    doc = {"_id": "x", "word_count": 5.0, "keywords": [{"rank": 2.0}, {"rank": 2.5}, {"rank": 3e10}, None, {}]}
    books = {"results": {"published_date": "2024-01-07", "lists": [{"list_id": 7.0, "books": [{"rank": 1.0, "title": "T"}]}]}}
    files = spark.createDataFrame([("a", "archives", json.dumps({"response": {"docs": doc}})), ("b", "books", json.dumps(books))],
                                  "file_name string, collection string, body string").withColumn("arrived_at", F.lit(None).cast("timestamp"))
    parsed = landing.parse_landing(files)
    article = landing.rows_for(parsed, "archives").first()
    assert (article["word_count"], article["headline"]) == (5, None)
    assert [k and k["rank"] for k in article["keywords"]] == [2, None, None, None, None]
    row = landing.rows_for(parsed, "books").first()
    assert (row["list_id"], row["books"][0]["rank"], row["books"][0]["title"]) == (7, 1, "T")


def test_loaded_doc_fields(spark):
    parsed = landing.parse_landing(fake_landing(spark))
    rows = landing.rows_for(parsed, "archives").collect()
    assert len(rows) == 3
    r = rows[0]
    assert r.article_id == "news://article/x1" and r.section_name == "World "
    assert r.headline.print_headline == "P" and r.keywords[0].rank == 21
    assert json.loads(r.byline) == {"original": "By A"} and json.loads(r.multimedia) == []
    assert r.pub_year == 2024
    assert "subsection_name" not in rows[0].asDict()
    books = landing.rows_for(parsed, "books").collect()
    assert [(b.list_id, b.published_date, b.books) for b in books] == [(3, "2024-01-07", [])]


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_audit_and_loads_match_python(spark, sample, scratch_dir):
    from tests.conftest import data_dir
    base = data_dir(sample)
    files = read_table(spark, base, "landing_files").collect()
    audit = ingest.landing_file_audit(spark, base, f"{scratch_dir}/audit").collect()
    assert sorted((a.file_name, a.arrived_at, a.code, a.rows_loaded) for a in audit) == \
        sorted((f.file_name, f.arrived_at, *expected_audit(f.collection, f.body)) for f in files)
    for collection, job in (("archives", ingest.load_archive_files),
                            ("articles", ingest.load_search_files)):
        got = job(spark, base, f"{scratch_dir}/{collection}").collect()
        got = sorted((r.file_name, r.article_id, r.pub_date, r.section_name, r.word_count,
                      r.headline.main if r.headline else None, len(r.keywords or []))
                     for r in got)
        want = sorted(row for f in files if f.collection == collection
                      and expected_audit(f.collection, f.body)[0] == 0
                      for row in expected_articles(f.file_name, f.body))
        assert got == want
    lists = ingest.load_bestseller_files(spark, base, f"{scratch_dir}/books").collect()
    want = sum(expected_audit("books", f.body)[1] for f in files if f.collection == "books")
    assert len(lists) == want
    quarantined = spark.read.parquet(f"{scratch_dir}/audit/quarantine").count()
    assert quarantined == sum(1 for a in audit if a.code != 0)
