"""Readers of raw inputs and calendar helpers, on files written by the tests."""

from __future__ import annotations

import datetime as dt
import json
import os

from quire.functions.dates import sundays_between
from quire.operators.articles import count_by_month, value_counts
from quire.sources import landing
from quire.sources.tables import read_players_csv


def test_landing_folder_reader(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "archives")
    os.makedirs(folder)
    # Made-up archive files: one good, one truncated, one not JSON at all.
    good = {"response": {"docs": [{"_id": "news://article/a", "pub_date": "2024-01-01T00:00:00+0000"}]}}
    with open(os.path.join(folder, "good.json"), "w") as f:
        json.dump(good, f, indent=2)          # multi-line body
    with open(os.path.join(folder, "cut.json"), "w") as f:
        f.write('{"response": {"docs": [')
    with open(os.path.join(folder, "notes.txt"), "w") as f:
        f.write("ignored")
    rows = landing.read_landing_dir(spark, folder, "archives")
    parsed = {r.file_name: (r.code, r.rows_loaded)
              for r in landing.parse_landing(rows).collect()}
    assert parsed == {"archives/good.json": (0, 1), "archives/cut.json": (100, 0)}
    arrived = rows.select("arrived_at").first()[0]
    assert isinstance(arrived, dt.datetime)


def test_players_csv_reader(spark, scratch_dir):
    path = os.path.join(scratch_dir, "players.csv")
    with open(path, "w") as f:
        f.write("player,pos,age,bref_team_id,g,mp,pts,ast,trb,stl,blk\n")
        f.write("A Made Up,PG,23,XYZ,10,100,50,20,10,5,1\n")
        f.write("B Made Up,G,,TOT,1,2,3,4,5,,\n")
    df = read_players_csv(spark, path)
    rows = df.orderBy("row_id").collect()
    assert df.columns[0] == "row_id"
    assert [(r.player, r.age, r.stl) for r in rows] == [("A Made Up", 23, 5), ("B Made Up", None, None)]
    assert rows[0].row_id < rows[1].row_id


def test_sundays_between(spark):
    days = [r.day for r in sundays_between(spark, "2024-02-25", "2024-03-17").collect()]
    assert days == [dt.date(2024, 2, 25), dt.date(2024, 3, 3), dt.date(2024, 3, 10),
                    dt.date(2024, 3, 17)]
    assert sundays_between(spark, "2024-02-26", "2024-03-02").count() == 0


def test_inclusive_end_and_ordering(spark):
    rows = [("a", "2024-01-31T00:00:00+0000", "X"), ("b", "2024-02-01T00:00:00+0000", "Y"),
            ("c", "2024-01-15T12:00:00+0000", None), ("d", "2024-01-16T12:00:00+0000", None)]
    df = spark.createDataFrame(rows, "article_id string, pub_date string, news_desk string")
    start, end = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    half_open = count_by_month(df, ["news_desk"], start, end).collect()
    closed = count_by_month(df, ["news_desk"], start, end, inclusive_end=True).collect()
    assert sum(r["count"] for r in half_open) == 3
    assert sum(r["count"] for r in closed) == 4
    up = count_by_month(df, ["news_desk"], start, end, ascending=True).collect()
    assert [r["count"] for r in up] == [1, 2]
    down = value_counts(df, "news_desk", ascending=False).collect()
    assert [(r.news_desk, r["count"]) for r in down] == [(None, 2), ("X", 1), ("Y", 1)]


def test_only_one_strict_json_value_is_valid(spark):
    # Made-up bodies: whole, blank, doubled, with trailing text and single-quoted.
    good = '{"response": {"docs": [{"_id": "news://article/a"}]}}'
    bodies = [good, f" {good}\n", "", "  ", good + good, good + " x", good.replace('"', "'"), "null"]
    files = spark.createDataFrame([(f"archives/{k}.json", "archives", None, body) for k, body in enumerate(bodies)],
                                  "file_name string, collection string, arrived_at timestamp, body string")
    parsed = landing.parse_landing(files)
    assert [r.code for r in parsed.orderBy("file_name").collect()] == [0, 0, 100, 100, 100, 100, 100, 200]
    assert landing.article_rows(parsed).count() == 2


def test_loads_without_rows_keep_their_columns(spark, scratch_dir):
    from quire.plans.ingest import load_archive_files, load_bestseller_files
    files = [("archives/a.json", "archives", None, "{"), ("books/b.json", "books", None, "")]
    spark.createDataFrame(files, "file_name string, collection string, arrived_at timestamp, body string").write.parquet(
        f"{scratch_dir}/landing_files.parquet")
    assert load_archive_files(spark, scratch_dir).columns == ["file_name", *landing.ARTICLE_COLUMNS]
    assert load_bestseller_files(spark, scratch_dir).count() == 0


def test_player_columns_are_found_by_name(spark, scratch_dir):
    path = os.path.join(scratch_dir, "season.csv")
    with open(path, "w") as f:
        f.write("Rk,pos,player,age,pts,fg\n1,PG,A Made Up,23,50,0.5\n2,C,B Made Up,old,7,0.1\n")
    rows = read_players_csv(spark, path).orderBy("row_id").collect()
    assert [(r.player, r.pos, r.age, r.pts, r.stl) for r in rows] == [("A Made Up", "PG", 23, 50, None), ("B Made Up", "C", None, 7, None)]


def test_period_reports_read_only_their_years(spark, scratch_dir):
    rows = [("a", "2023-12-31T23:30:00-0500", "X", 2024), ("b", "2022-05-01T00:00:00+0000", "X", 2022)]
    spark.createDataFrame(rows, "article_id string, pub_date string, news_desk string, pub_year int").write.partitionBy(
        "pub_year").parquet(f"{scratch_dir}/archive")
    counts = count_by_month(spark.read.parquet(f"{scratch_dir}/archive"), ["news_desk"], dt.date(2024, 1, 1), dt.date(2024, 2, 1))
    assert [(r.year, r.month, r["count"]) for r in counts.collect()] == [(2024, 1, 1)]
    assert "PartitionFilters: [isnotnull(pub_year" in counts._jdf.queryExecution().toString()
