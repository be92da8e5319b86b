"""HTML helpers: the price span of a shop page and the cover image tag."""

from __future__ import annotations

import html as _html
import re

import pandas as pd
from pyspark.sql import Column, functions as F
from pyspark.sql.types import StringType

# Class of the element holding the displayed price on a shop page.
PRICE_SPAN_CLASS = "a-size-base a-color-price a-color-price"

# The rest of a tag; a ">" inside a quoted attribute value does not end it, the page's end does.
_REST = r"""(?:[^>"']++|"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))*+(?:>|\Z)"""
# One attribute other than class, with the space after it.
_ATTRIBUTE = r"""(?!class[\s=/>])[^\s=/>]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"']++))?+[\s/]*+"""
_PRICE_TAG = (rf"<span[\s/]++(?:{_ATTRIBUTE})*+class\s*+=\s*+"
              rf"""(?-i:"{PRICE_SPAN_CLASS}"|'{PRICE_SPAN_CLASS}'){_REST}""")
_TAG = rf"<[a-z/!?]{_REST}"
# Comments, scripts and style sheets hold no elements.
_HIDDEN = rf"<!--.*?(?:-->|\Z)|<script\b{_REST}.*?(?:</script\s*>|\Z)|<style\b{_REST}.*?(?:</style\s*>|\Z)"

_TO_PRICE = re.compile(rf"(?:[^<]++|(?!{_PRICE_TAG})(?:{_HIDDEN}|{_TAG}|<))*+{_PRICE_TAG}", re.I | re.S)
_MARKUP = re.compile(rf"{_HIDDEN}|<(?P<close>/?)span(?=[\s/>]){_REST}|{_TAG}", re.I | re.S)


def _price_text(page: str | None) -> str | None:
    """Text of the first price span up to its own closing tag; null when that is missing."""
    opening = _TO_PRICE.match(page) if page else None
    if opening is None:
        return None
    text, at, depth = [], opening.end(), 1
    for markup in _MARKUP.finditer(page, at):
        text.append(page[at:markup.start()])
        at = markup.end()
        if markup["close"] is not None:
            depth += -1 if markup["close"] else 1
            if depth == 0:
                return _html.unescape("".join(text)).strip().replace("\u00a0", " ")
    return None


@F.pandas_udf(StringType())
def _price_texts(pages: pd.Series) -> pd.Series:
    return pages.map(_price_text)


def price_span_text(page: Column | str) -> Column:
    """Visible text of a page's first price span; null when the page has none.

    Tags are removed, entities decoded, the ends trimmed and no-break spaces
    made plain.  A span that is never closed, as on a page cut short, counts as
    none.  Only pages that hold the class text at all go to Python.
    """
    page = F.col(page) if isinstance(page, str) else page
    return _price_texts(F.when(page.contains(PRICE_SPAN_CLASS), page))


def escape_html(c: Column | str) -> Column:
    """Escape ``& < > " '`` as ``&amp; &lt; &gt; &quot; &#x27;``."""
    out = F.col(c) if isinstance(c, str) else c
    for raw, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"),
                        ('"', "&quot;"), ("'", "&#x27;")):
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out


def cover_tag(url: Column | str, image: Column | str, description: Column | str) -> Column:
    """Linked cover image: ``<a href=URL ...><img src=IMAGE ... alt=DESC/></a>``.

    A null link or image is written as the text ``None``; the description is
    escaped and empty when null.
    """
    def text(c):
        return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit("None"))
    alt = F.coalesce(escape_html(description), F.lit(""))
    return F.concat(F.lit('<a href="'), text(url), F.lit('" target="_blank"><img src="'),
                    text(image), F.lit('" style="height: 50px; width: 33px;" alt="'),
                    alt, F.lit('"/></a>'))
