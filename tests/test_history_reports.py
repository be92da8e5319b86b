"""Bursts, rival runs, subtotals, price ranges and row differences on made-up rows."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter
from decimal import Decimal

from quire.operators.articles import archive_subtotals, keyword_bursts, row_differences
from quire.operators.books import rival_runs
from quire.operators.prices import price_range
from quire.plans import archive
from quire.sources.tables import read_table


def test_a_gap_of_two_days_ends_a_burst(spark):
    def row(key, text, *words):
        return key, text, [{"value": w} for w in words]
    rows = [row("a", "2024-01-01T00:00:00+0000", "x", "x", None, "y"), row("b", "2024-01-02T23:59:59+0000", "x"),
            row("b", "2024-01-02T23:59:59+0000", "x"), row("c", "2024-01-04T23:59:59+0000", "x"),
            row("d", "2024-01-06T18:59:58-0500", "x"), row("e", "2024-02-30T00:00:00+0000", "x"), row("f", None, "x"),
            ("g", "2024-01-01T00:00:00+0000", None), row("a", "2024-01-01T05:00:00+0000", "x")]
    articles = spark.createDataFrame(rows, "article_id string, pub_date string, keywords array<struct<value: string>>")
    found = {(r["keyword"], r["started"].isoformat(), r["ended"].isoformat(), r["articles"]) for r in keyword_bursts(articles).collect()}
    assert found == {("y", "2024-01-01T00:00:00", "2024-01-01T00:00:00", 1), ("x", "2024-01-01T00:00:00", "2024-01-02T23:59:59", 2),
                     ("x", "2024-01-04T23:59:59", "2024-01-06T23:59:58", 2)}


def test_rivals_share_consecutive_snapshots(spark):
    first = dt.date(2020, 1, 5)
    on_list = {"a": [*range(0, 40), *range(50, 54)], "b": [*range(3, 6), *range(30, 60)], "c": range(36, 52)}
    rows = []
    for week in range(60):
        if week == 45:
            continue  # no snapshot, so runs go on across this week
        books = [{"primary_isbn13": isbn, "author": " Ann\t" if isbn == "a" else "Ann"} for isbn, weeks in on_list.items() if week in weeks]
        rows.append((1, (first + dt.timedelta(weeks=week)).isoformat(), [*books, {"primary_isbn13": None, "author": "Ann"}]))
    rows += [rows[7], (1, "bad date", rows[7][2]), (2, "2020-01-05", None)]
    lists = spark.createDataFrame(rows, "list_id int, published_date string, books array<struct<primary_isbn13: string, author: string>>")
    weeks = lambda k: first + dt.timedelta(weeks=k)
    want = {("a", "b", weeks(30), weeks(39), 10), ("a", "b", weeks(50), weeks(53), 4), ("a", "c", weeks(36), weeks(39), 4),
            ("b", "c", weeks(36), weeks(51), 15)}
    for span in (2, 26, 1000):
        found = rival_runs(lists, span=span).collect()
        assert {(r["isbn13_a"], r["isbn13_b"], r["from_date"], r["to_date"], r["weeks"]) for r in found} == want and len(found) == 4
        assert {r["author"] for r in found} == {"Ann"}


def test_totals_differ_from_nulls(spark):
    rows = [("s", None, "2024-01-01T00:00:00+0000"), ("s", "d", None), (None, None, None), (None, None, None)]
    found = archive_subtotals(spark.createDataFrame(rows, "section_name string, news_desk string, pub_date string")).collect()
    by_kind = Counter()
    for r in found:
        by_kind[r["all_sections"], r["all_desks"], r["all_years"]] += r["articles"]
    assert by_kind == {(a, b, c): 4 for a in (False, True) for b in (False, True) for c in (False, True)}
    assert sorted((r["section_name"] or "-", r["articles"]) for r in found
                  if r["all_desks"] and r["all_years"] and not r["all_sections"]) == [("-", 2), ("s", 2)]


def test_price_window_has_thirty_days(spark):
    def quote(number, day, price, status="OK"):
        return number, "1", "US", price, status, dt.datetime(2024, 1, 1, 23) + dt.timedelta(days=day), None
    rows = [quote(1, 0, "$1.00"), quote(1, 0, "$1.00"), quote(2, 29, "$2.00"), quote(3, 29, "$4.50"), quote(4, 30, "$3.00"), quote(5, 30, "x"), quote(6, 31, "$9", "KO")]
    quotes = spark.createDataFrame(rows, "quote_id bigint, isbn10 string, country string, price string, status string, quoted_at timestamp, received_at timestamp")
    found = sorted(tuple(r)[3:] for r in price_range(quotes).collect())
    assert found == [(dt.date(2024, 1, 1), 1, Decimal("1.00"), Decimal("1.00"), 1.0),
                     (dt.date(2024, 1, 30), 3, Decimal("1.00"), Decimal("4.50"), 2.5),
                     (dt.date(2024, 1, 31), 3, Decimal("2.00"), Decimal("4.50"), 9.5 / 3)]


def test_archive_and_search_rows_by_number_of_copies(spark, sf001):
    def plain(value):
        return json.dumps(value.asDict(recursive=True), sort_keys=True) if hasattr(value, "asDict") else json.dumps(
            [v and v.asDict() for v in value]) if isinstance(value, list) else value
    found = archive.archive_search_differences(spark, sf001)
    columns = found.columns[:-2]
    sides = [Counter(tuple(map(plain, r)) for r in side.select(columns).collect())
             for side in (read_table(spark, sf001, "articles"), archive.load_search_files(spark, sf001))]
    want = {row: (sides[0][row], sides[1][row]) for row in sides[0] | sides[1] if sides[0][row] != sides[1][row]}
    got = {tuple(map(plain, r[:-2])): (r["archive_copies"], r["search_copies"]) for r in found.collect()}
    assert got == want and found.count() == len(want)


def test_row_differences_treat_nulls_as_equal(spark):
    left = spark.createDataFrame([(None, [1]), (None, [1]), (1, None), (2, [2, 1])], "a int, b array<int>")
    right = spark.createDataFrame([(None, [1]), (1, None), (2, [1, 2])], "a int, b array<int>")
    found = {(r["a"], tuple(r["b"]), r["l2"], r["r2"]) for r in row_differences(left, right, ["a", "b"], "l2", "r2").collect()}
    assert found == {(None, (1,), 2, 1), (2, (2, 1), 1, 0), (2, (1, 2), 0, 1)}
