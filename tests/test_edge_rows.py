"""Player, bestseller and price rules on small hand-made rows (all names are made up)."""

from __future__ import annotations

import datetime as dt

from quire.operators import books, players, prices as price_ops

PLAYER_DDL = ("row_id bigint, player string, pos string, age int, bref_team_id string, g int, "
              "mp int, pts int, ast int, trb int, stl int, blk int")


def player_rows(spark):
    rows = [
        (1, "Ann Young", "PG", 23, "AAA", 10, 100, 50, 20, 10, None, 1),
        (2, "Ben Edge", "SG", 24, "AAA", 0, 0, 0, 0, 0, 0, 0),
        (3, "Cy Unknown", "C", None, "BBB", 5, 50, 5, 5, 5, 5, 5),
        (4, "Dee Traded", "SF", 30, "TOT", 20, 400, 200, 40, 60, 10, 2),
        (5, "Dee Traded", "SF", 30, "AAA", 12, 240, 120, 25, 35, 6, 1),
        (6, "Dee Traded", "SF", 30, "BBB", 8, 160, 80, 15, 25, 4, 1),
        (7, "Gus Guard", "G", 26, "BBB", 9, 90, 9, 9, 9, 9, 9),
        (8, "Nat Nullteam", "PF", 27, None, 1, 10, 1, 1, 1, 1, 1),
    ]
    return spark.createDataFrame(rows, PLAYER_DDL)


def test_clean_lines_and_cohorts(spark):
    df = player_rows(spark)
    assert sorted(r.row_id for r in players.clean_players(df).collect()) == [1, 2, 3, 5, 6, 8]
    cohorts = {r.row_id: r.cohort for r in players.age_cohorts(df).collect()}
    assert cohorts == {1: "rookie", 2: "senior", 5: "senior", 6: "senior", 8: "senior"}


def test_first_line_and_per_game(spark):
    df = player_rows(spark)
    first = {(r.player, r.stat): (r.value, r.row_id)
             for r in players.compare_players(df).collect()}
    assert first[("Dee Traded", "pts")] == (120, 5)     # least row_id among clean lines
    assert first[("Ann Young", "stl")] == (None, 1)
    per_game = {r.row_id: r for r in players.player_per_game(df).collect()}
    assert per_game[2].pts_pg is None                   # no games played
    assert per_game[1].stl_pg is None and per_game[1].pts_pg == 5.0


def test_traded_and_team_totals(spark):
    df = player_rows(spark)
    traded = {r.player: (r.n_teams, r.has_total) for r in players.traded_players(df).collect()}
    assert traded == {"Dee Traded": (2, True)}
    totals = {(r.bref_team_id, r.pos): r for r in players.team_position_totals(df).collect()}
    assert totals[("AAA", "PG")].stl == 0               # only a null value: sum is 0
    assert (None, "PF") in totals
    top = [(r.stat, r.pos, r.position, r.bref_team_id, r.total)
           for r in players.top_teams(df).collect() if r.pos == "SF" and r.stat == "pts"]
    assert top == [("pts", "SF", 1, "AAA", 120), ("pts", "SF", 2, "BBB", 80)]


BOOK = "struct<title:string,author:string,publisher:string,primary_isbn10:string," \
       "primary_isbn13:string,amazon_product_url:string,description:string,rank:int," \
       "rank_last_week:int,weeks_on_list:int,book_image:string,book_image_width:int," \
       "book_image_height:int>"
LIST_DDL = f"published_date string, list_id int, list_name string, books array<{BOOK}>"


def entry(isbn10, isbn13, rank, last=None, image=None, desc=None):
    return ("T", "A", "P", isbn10, isbn13, None, desc, rank, last, 1, image, None, None)


def list_rows(spark):
    rows = [
        # 2024-01-07 is the first Sunday of 2024; the book appears at two ranks.
        ("2024-01-07", 1, "L1", [entry("012345678X", "9780123456786", 1, 0, "img1", "first"),
                                 entry("012345678X", "9780123456786", 3, 0)]),
        ("2024-01-14", 1, "L1", [entry("012345678X", "9780123456786", 2, 1, "img2"),
                                 entry(None, None, 4, 0)]),
        ("2024-01-21", 1, "L1", []),                      # stored week with no entries
        ("2024-01-28", 1, "L1", [entry("012345678X", "9780123456786", 5, 9)]),
        ("2024-01-06", 2, "L2", None),                    # a Saturday, week 0, no array
        ("2024-01-07", 2, "L2", [entry("012345678X", "9780123456786", 7)]),
    ]
    return spark.createDataFrame(rows, LIST_DDL)


def test_book_groups_first_and_last(spark):
    df = list_rows(spark)
    groups = {(r.primary_isbn10, r.rank): r for r in books.all_books(df).collect()}
    g = groups[("012345678X", 1)]
    assert (g["count"], g.year, g.month, g.day, g.week) == (1, 2024, 1, 7, 1)
    assert g.description == "first" and g.book_image == "img1"
    assert groups[(None, 4)].list_ids == [1]
    listed = {r.isbn10 for r in books.all_isbns(df).collect()}
    assert listed == {"012345678X"}
    tags = {r.isbn10: r.tag for r in books.cover_tags(df).collect()}
    assert 'src="None"' in tags["012345678X"]           # last entry (2024-01-28) has no image


def test_runs_moves_and_missing_weeks(spark):
    df = list_rows(spark)
    runs = {(r.list_id, r.primary_isbn13): r for r in books.book_runs(df).collect()}
    r = runs[(1, "9780123456786")]
    # Present on 01-07 and 01-14, absent from the stored 01-21, back on 01-28.
    assert (r.weeks, r.best_rank, r.longest_run) == (3, 1, 2)
    assert (r.first_date, r.last_date) == (dt.date(2024, 1, 7), dt.date(2024, 1, 28))
    moves = {(m.list_id, m.published_date): m for m in books.rank_moves(df).collect()
             if m.primary_isbn13 == "9780123456786"}
    m = moves[(1, dt.date(2024, 1, 14))]
    assert (m.rank, m.prev_rank, m.change, m.reported_last, m.consistent) == (2, 1, -1, 1, True)
    late = moves[(1, dt.date(2024, 1, 28))]
    assert late.prev_date == dt.date(2024, 1, 21) and late.prev_rank is None
    assert late.consistent is False                      # reported 9, previous week absent
    assert books.missing_list_weeks(df).count() == 0     # list 2: 01-06 and 01-07 only


PRICE_DDL = "isbn10 string, price string, country string, last_update string"
QUOTE_DDL = ("quote_id bigint, isbn10 string, country string, price string, status string, "
             "quoted_at timestamp, received_at timestamp")


def test_freshness_and_upsert_rules(spark):
    ops = price_ops
    stored = spark.createDataFrame([
        ("0000000001", "$1.00", "US", "2024-10-17"),          # exactly 90 days before as_of
        ("0000000002", "$2.00", "US", "2024-10-16"),          # one day stale
        ("0000000003", "2,00 €", "FR", "2025-01-10"),         # fresh but another country
        ("0000000004", "$4.00", "us", "2025-01-10"),          # lower-case country
        ("0000000005", "$5.00", "US", "10/01/2025"),          # day-first date
        ("0000000006", "unknown price", "US", "2025-01-01"),  # failed lookup, fresh
    ], PRICE_DDL)
    fresh = {r.isbn10 for r in ops.fresh_isbns(stored, dt.date(2024, 10, 17)).collect()}
    assert fresh == {"0000000001", "0000000006"}
    t = dt.datetime
    quotes = spark.createDataFrame([
        (1, "0000000003", "US", "$3.10", "OK", t(2025, 1, 2), t(2025, 1, 2)),
        (2, "0000000003", "DE", "3,20 €", "OK", t(2025, 1, 3), t(2025, 1, 3)),   # latest wins
        (3, "000000009X", "US", "$9.00", "OK", t(2025, 1, 4), t(2025, 1, 4)),    # new ISBN
        (4, "0000000001", "US", "$1.50", "OK", t(2025, 1, 5), t(2025, 1, 5)),
        (5, "0000000001", "US", "unknown price", "KO", t(2025, 1, 5), t(2025, 1, 6)),  # tie: larger id
    ], QUOTE_DDL)
    result = {r.isbn10: (r.price, r.country, r.last_update)
              for r in ops.upsert_prices(stored, ops.latest_quotes(quotes)).collect()}
    assert result["0000000003"] == ("3,20 €", "DE", "2025-01-03")
    assert result["000000009X"] == ("$9.00", "US", "2025-01-04")
    assert result["0000000001"] == ("unknown price", "US", "2025-01-05")
    assert result["0000000002"] == ("$2.00", "US", "2024-10-16")
    assert len(result) == 7
