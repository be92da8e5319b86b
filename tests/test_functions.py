"""Column functions on small hand-made rows, odd cases included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from quire.functions.dates import month_bounds, months_back, parse_day, parse_pub_ts, sunday_week
from quire.functions.html import cover_tag, price_span_text
from quire.functions.prices import format_price, is_fresh, price_amount, product_url
from quire.functions.ranks import cap_rank, inverse_rank
from quire.functions.text import words


def one_col(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr).collect()]


def test_pub_time_parsing(spark):
    values = ["2024-01-31T23:30:00-0500",   # next UTC month
              "2024-02-29T00:00:00+0000",   # leap day at midnight
              "2023-02-29T10:00:00+0000",   # impossible date
              "2023-02-30T10:00:00+0000",
              "31/01/2024", "2024-01-31", "", None, "2024-1-5T10:00:00+0000"]
    got = one_col(spark, values, "s string", parse_pub_ts("s"))
    assert got[0] == dt.datetime(2024, 2, 1, 4, 30)
    assert got[1] == dt.datetime(2024, 2, 29, 0, 0)
    assert got[2:] == [None] * 7


def test_day_parsing_and_sunday_weeks(spark):
    days = ["2023-01-01", "2022-01-01", "2022-01-02", "2024-12-31", "01/02/2024", None]
    got = one_col(spark, days, "s string", sunday_week(parse_day("s")))
    # 2023-01-01 is a Sunday (week 1); 2022-01-01 a Saturday before the first Sunday (week 0).
    assert got[:4] == [1, 0, 1, 52]
    assert got[4:] == [None, None]


def test_cap_rank_keeps_null(spark):
    got = one_col(spark, [1, 20, 21, 60, None], "r int", cap_rank("r"))
    assert got == [1, 20, 20, 20, None]
    assert one_col(spark, [1, None], "r int", inverse_rank("r")) == [0.5, None]


def test_words_split_on_letters_and_digits(spark):
    got = one_col(spark, ["Élections and CO2-Governance's", None], "s string", words("s"))
    assert got == [["élections", "and", "co2", "governance", "s"], None]


def test_price_amounts(spark):
    texts = ["$12.05", "$1,234.50", "$7", "CDN$ 9.10", "£9.99", "12,05 €", "12,05\u00a0€",
             "¥1,980", "  $3.00 ", "$1,234,567.89", "unknown price", None, "12.05 €", "$12.5", "€12,05",
             "$12,50", "£9,9", "$1234,567", "¥,123", "$1,234,56", "CDN$ 1,23.00"]
    rows = one_col(spark, texts, "s string", price_amount("s"))
    got = [(r["amount"], r["currency"]) for r in rows]
    assert got == [
        (Decimal("12.05"), "USD"), (Decimal("1234.50"), "USD"), (Decimal("7.00"), "USD"),
        (Decimal("9.10"), "CAD"), (Decimal("9.99"), "GBP"), (Decimal("12.05"), "EUR"),
        (Decimal("12.05"), "EUR"), (Decimal("1980.00"), "JPY"), (Decimal("3.00"), "USD"),
        (Decimal("1234567.89"), "USD"), *[(None, None)] * 11]


def test_format_price(spark):
    df = spark.createDataFrame(
        [(Decimal("12.05"), "FR"), (Decimal("1234.50"), "DE"), (Decimal("0.07"), "JP"),
         (Decimal("9.90"), "UK"), (Decimal("5.00"), "US"), (Decimal("5.00"), "CA"),
         (None, "US")], "a decimal(12,2), c string")
    got = [r[0] for r in df.select(format_price("a", "c")).collect()]
    assert got == ["12,05 €", "1234,50 €", "¥0.07", "£9.90", "$5.00", "unknown price",
                   "unknown price"]


def test_product_url_and_freshness(spark):
    df = spark.createDataFrame([("0123456789", "US"), ("123456789X", "JP"), ("1", "us"),
                                ("2", None)], "i string, c string")
    got = [r[0] for r in df.select(product_url("i", "c")).collect()]
    assert got == ["https://www.amazon.com/dp/0123456789",
                   "https://www.amazon.co.jp/dp/123456789X",
                   "https://www.amazon.fr/dp/1", "https://www.amazon.fr/dp/2"]
    oldest = dt.date(2024, 10, 17)
    fresh = one_col(spark, ["2024-10-17", "2024-10-16", "17/10/2024", None], "s string",
                    is_fresh("s", oldest))
    assert fresh == [True, False, False, False]


def test_price_span_extraction(spark):
    cls = "a-size-base a-color-price a-color-price"
    pages = [
        f'<div><span class="{cls}">  33,19&nbsp;€\n</span></div>',
        f'<span id="p4" data-x="1" class="{cls}">\n  <b>$12.05</b> </span>',
        f"<span class='{cls}'>&pound;9.99</span>",
        '<span class="a-size-base a-color-price">$1.00</span>',          # near miss
        f'<span class="a-size-base">x</span><span class="{cls}">$2.00</span>'
        f'<span class="{cls}">$3.00</span>',                              # first counts
        f'<span class="{cls}">   </span>',
        '<p>no price here</p>',
        f'<span class="{cls}"><span class="sym">$</span>12.05 <i>now</i></span>',  # nested
        f'<span class="{cls}">$1.00' + "<b>x</b>" * 50_000,   # never closed, very long
    ]
    got = one_col(spark, pages, "h string", price_span_text("h"))
    assert got == ["33,19 €", "$12.05", "£9.99", None, "$2.00", "", None, "$12.05 now", None]


def test_cover_tag_escapes_description(spark):
    df = spark.createDataFrame([("u", "i", 'A & B <c> "d" \'e\''), (None, None, None)],
                               "u string, i string, d string")
    got = [r[0] for r in df.select(cover_tag("u", "i", "d")).collect()]
    assert got[0] == ('<a href="u" target="_blank"><img src="i" style="height: 50px; '
                      'width: 33px;" alt="A &amp; B &lt;c&gt; &quot;d&quot; &#x27;e&#x27;"/></a>')
    assert got[1] == ('<a href="None" target="_blank"><img src="None" style="height: 50px; '
                      'width: 33px;" alt=""/></a>')


def test_month_helpers():
    assert month_bounds(2024, 3, 2024, 2) == (dt.date(2024, 2, 1), dt.date(2024, 4, 1))
    assert month_bounds(2024, 12, 2024, 12) == (dt.date(2024, 12, 1), dt.date(2025, 1, 1))
    back = months_back(dt.date(2024, 12, 15), 36)
    assert back[0] == (2022, 1) and back[-1] == (2024, 12) and len(back) == 36
