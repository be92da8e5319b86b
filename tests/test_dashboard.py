"""The dashboard's charts over the newest deliveries, and predictions for articles as they arrive."""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil

import pyarrow.parquet as pq
import pytest
from quire.plans.dashboard import publish_dashboard
from quire.plans.ingest import load_search_files
from quire.plans.models import saved_model_dir, train_section_model
from quire.sources import landing
from quire.sources.tables import read_table
from quire.streaming import new_sections
from tests.compare import assert_same_rows
from tests.test_streams import forget_last_commit, publish, write_chunks

# Columns of each chart's statement that the dashboard shows: label, detail, value, score, price.
SHOWN = {
    "articles_per_month": "year_month, NULL, count, NULL, NULL",
    "top_sections_by_month": "section_name, format('{:04d}/{:02d}', year, month), count, NULL, NULL",
    "top_keywords": "keyword, NULL, total, NULL, NULL",
    "keyword_frequency_rank": "keyword, kind, count, score, NULL",
    "keyword_terms": "term, NULL, n, NULL, NULL",
    "best_publishers": "publisher, NULL, total, score, NULL",
    "best_authors": "author, NULL, total, score, NULL",
    "best_books": "isbn10, NULL, total, score, price",
}


def test_newest_list_wins_whole(spark):
    day = [dt.datetime(2024, 1, d) for d in range(1, 4)]

    def body(date, *lists):
        return json.dumps({"results": {"published_date": date, "bestsellers_date": "2023-12-30", "lists": list(lists)}})

    # Made-up deliveries.
    rows = [
        ("books/a.json", "books", day[0], body("2024-01-07", {"list_id": 1, "list_name": "old", "updated": "only here"}, {"list_id": 2})),
        ("books/b.json", "books", day[1], body("2024-01-07", {"list_id": 1, "list_name": "new"}, {"list_name": "no id"})),
        ("books/c.json", "books", day[1], body("2024-01-07", {"list_id": 3, "list_name": "own date", "published_date": "2024-01-14"})),
        ("books/d.json", "books", day[2], body(None, {"list_id": 1, "list_name": "no date"})),
        ("books/e.json", "books", day[2], body("2024-01-07", {"list_id": 1, "list_name": "cut"})[:-1]),
    ]
    files = spark.createDataFrame(rows, "file_name string, collection string, arrived_at timestamp, body string")
    got = {(r.list_id, r.published_date): (r.list_name, r.updated, r.bestsellers_date) for r in landing.newest_lists(files).collect()}
    assert got == {(1, "2024-01-07"): ("new", None, "2023-12-30"), (2, "2024-01-07"): (None, None, "2023-12-30"),
                   (3, "2024-01-14"): ("own date", None, "2023-12-30")}


def test_new_articles_restart(spark, sf001, scratch_dir):
    root, source, out, checkpoint = (f"{scratch_dir}/{name}" for name in ("model", "source", "out", "checkpoint"))
    counts = {r["label"]: r["n_train"] for r in train_section_model(spark, sf001, root).collect()}
    model = saved_model_dir(spark, sf001, root)
    chunks = write_chunks(read_table(spark, sf001, "landing_files"), "arrived_at", 4, f"{scratch_dir}/chunks")
    publish(chunks[:2], source, 0)
    new_sections.start_new_sections(spark, source, model, out, checkpoint, max_files_per_trigger=1)
    forget_last_commit(checkpoint)
    publish(chunks[2:], source, 2)
    new_sections.start_new_sections(spark, source, model, out, checkpoint, max_files_per_trigger=1)
    got = new_sections.read_predictions(spark, out).collect()

    loaded = [r for r in load_search_files(spark, sf001).collect()
              if r.headline and r.headline["main"] is not None and r.lead_paragraph is not None]
    assert_same_rows([tuple(r)[:4] for r in got],
                     [(r.file_name, r.article_id, r.headline["main"], r.section_name and r.section_name.strip()) for r in loaded])
    assert {r.predicted for r in got} <= set(counts)
    labelled = [r for r in got if r.actual is not None]
    right = sum(r.predicted == r.actual for r in labelled) / len(labelled)
    common = max(counts, key=counts.get)
    assert right >= 0.8 and right > sum(r.actual == common for r in labelled) / len(labelled)
