"""Shop-page prices against an HTML parser, and the archive dedupe laws."""

from __future__ import annotations

from html.parser import HTMLParser

import pytest

from quire.functions.html import PRICE_SPAN_CLASS, price_span_text
from quire.plans import archive, pricing
from quire.sources.tables import read_table


class _FirstPriceSpan(HTMLParser):
    """Text of the first span whose class is exactly the price class."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.depth = 0          # span nesting inside the price span
        self.found = False
        self.done = False
        self.parts: list[str] = []

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if self.found and tag == "span":
            self.depth += 1
        elif not self.found and tag == "span" and dict(attrs).get("class") == PRICE_SPAN_CLASS:
            self.found, self.depth = True, 1

    def handle_endtag(self, tag):
        if self.found and not self.done and tag == "span":
            self.depth -= 1
            if self.depth == 0:
                self.done = True

    def handle_data(self, data):
        if self.found and not self.done:
            self.parts.append(data)


def expected_price(html: str) -> tuple[str, str]:
    parser = _FirstPriceSpan()
    parser.feed(html)
    text = "".join(parser.parts).strip().replace("\u00a0", " ") if parser.found else ""
    return (text, "OK") if text else ("unknown price", "KO")


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_scraped_prices_match_html_parser(spark, sample):
    from tests.conftest import data_dir
    base = data_dir(sample)
    pages = read_table(spark, base, "product_pages").collect()
    want = sorted((p.isbn10 or "", p.country, *expected_price(p.html)) for p in pages)
    got = sorted((r.isbn10 or "", r.country, r.price, r.status)
                 for r in pricing.scrape_page_prices(spark, base).collect())
    assert got == want


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_dedupe_keeps_one_whole_row_per_id(spark, sample, scratch_dir):
    from tests.conftest import data_dir
    base = data_dir(sample)
    source = read_table(spark, base, "articles")
    out = archive.dedupe_articles(spark, base, f"{scratch_dir}/snapshot")
    assert out.count() == out.select("article_id").distinct().count()
    assert out.count() == source.select("article_id").distinct().count()
    # Every output row occurs in the input, unchanged.
    assert out.exceptAll(source).count() == 0


PRICE = f'<span class="{PRICE_SPAN_CLASS}">'


@pytest.mark.parametrize("page, text", [
    # Made-up pages.
    (f"{PRICE} $<b>1</b>&nbsp;2 </span>", "$1 2"),
    (f"{PRICE}a<span>b<span>c</span></span>d</span>{PRICE}no</span>", "abcd"),
    (f"<!-- {PRICE}no</span> -->{PRICE}yes</span>", "yes"),
    (f"<p title='{PRICE}no</span>'>{PRICE}yes</span>", "yes"),
    (f"""<span data-x="class='{PRICE_SPAN_CLASS}'">no</span>{PRICE}yes</span>""", "yes"),
    (f'<SPAN ID=1 CLASS="{PRICE_SPAN_CLASS}">yes</SPAN>no', "yes"),
    (f"<span title='a > b' class='{PRICE_SPAN_CLASS}'>yes</span>", "yes"),
    (f"<script>'{PRICE}no</span>'</script>{PRICE}yes</span>", "yes"),
    (f"1 < 2 {PRICE}3</span>", "3"),
    (f"{PRICE}never closed<span></span>", None),
    (f"{PRICE}</span>{PRICE}second</span>", ""),
    (f'<span class="{PRICE_SPAN_CLASS} x">no</span>', None),
    (f'<span data-class="{PRICE_SPAN_CLASS}">no</span>', None),
    ("<b>x</b>" * 100_000 + f"{PRICE}far</span>", "far"),
    ("", None), (None, None),
])
def test_first_price_span(spark, page, text):
    row = spark.createDataFrame([(page,)], "html string").select(price_span_text("html")).first()
    assert row[0] == text
