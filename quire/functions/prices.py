"""Price text: parsing into amounts, formatting, shop URLs and freshness."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F

from quire.functions.dates import parse_day

UNKNOWN_PRICE = "unknown price"
PRICE_VALIDITY_DAYS = 90

# Shop site of each country code; any other code uses the French site.
SHOP_BASE_URLS = {
    "FR": "https://www.amazon.fr",
    "IT": "https://www.amazon.it",
    "DE": "https://www.amazon.de",
    "JP": "https://www.amazon.co.jp",
    "UK": "https://www.amazon.co.uk",
    "US": "https://www.amazon.com",
}
DEFAULT_SHOP_BASE_URL = "https://www.amazon.fr"

# Accepted price texts: (currency code, pattern with the whole part in group 1
# and the optional cents in group 2).  The dollar, pound and yen forms may have
# commas, but only before groups of three digits.
_WHOLE = r"(\d{1,3}(?:,\d{3})+|\d+)"
PRICE_FORMS = (
    ("USD", rf"^\${_WHOLE}(?:\.(\d{{2}}))?$"),
    ("CAD", rf"^CDN\$ {_WHOLE}(?:\.(\d{{2}}))?$"),
    ("GBP", rf"^£{_WHOLE}(?:\.(\d{{2}}))?$"),
    ("EUR", r"^(\d+),(\d{2}) €$"),
    ("JPY", rf"^¥{_WHOLE}()$"),
)

AMOUNT_TYPE = "decimal(12,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def price_amount(c: Column | str) -> Column:
    """Struct ``(amount DECIMAL(12,2), currency)`` read from a price text.

    Texts that match none of the accepted forms (``unknown price``, null, ...)
    give a null amount and a null currency.
    """
    text = F.trim(F.replace(_col(c), F.lit("\u00a0"), F.lit(" ")))
    amount = F.lit(None).cast(AMOUNT_TYPE)
    currency = F.lit(None).cast("string")
    for code, pattern in reversed(PRICE_FORMS):
        hit = text.rlike(pattern)
        whole = F.replace(F.regexp_extract(text, pattern, 1), F.lit(","), F.lit(""))
        cents = F.regexp_extract(text, pattern, 2)
        value = F.concat(whole, F.lit("."),
                         F.when(cents == "", F.lit("00")).otherwise(cents)).try_cast(AMOUNT_TYPE)
        amount = F.when(hit, value).otherwise(amount)
        currency = F.when(hit & value.isNotNull(), F.lit(code)).otherwise(currency)
    return F.struct(amount.alias("amount"), currency.alias("currency"))


def format_price(amount: Column | str, country: Column | str) -> Column:
    """Price text as the shop shows it for a country.

    FR, DE and IT give ``12,05 €``; JP ``¥12.05``; UK ``£12.05``; US
    ``$12.05``; any other country or a null amount gives ``unknown price``.
    """
    a, c = _col(amount), _col(country)
    units = F.floor(a).cast("bigint")
    cents = (F.round(a * 100).cast("bigint") % 100).cast("int")
    dotted = F.format_string("%d.%02d", units, cents)
    return (F.when(a.isNull(), F.lit(UNKNOWN_PRICE))
            .when(c.isin("FR", "DE", "IT"), F.format_string("%d,%02d €", units, cents))
            .when(c == "JP", F.concat(F.lit("¥"), dotted))
            .when(c == "UK", F.concat(F.lit("£"), dotted))
            .when(c == "US", F.concat(F.lit("$"), dotted))
            .otherwise(F.lit(UNKNOWN_PRICE)))


def product_url(isbn10: Column | str, country: Column | str) -> Column:
    """Shop page URL: the country's site, ``/dp/`` and the ISBN-10 unchanged."""
    c = _col(country)
    base = F.lit(DEFAULT_SHOP_BASE_URL)
    for code, url in SHOP_BASE_URLS.items():
        base = F.when(c == code, F.lit(url)).otherwise(base)
    return F.concat(base, F.lit("/dp/"), _col(isbn10))


def fresh_since(as_of: dt.date, validity_days: int = PRICE_VALIDITY_DAYS) -> dt.date:
    """Oldest update date still fresh on ``as_of``."""
    return as_of - dt.timedelta(days=validity_days)


def is_fresh(last_update: Column | str, oldest: dt.date) -> Column:
    """True when the ``yyyy-MM-dd`` update date is on or after ``oldest``.

    Other date forms are never fresh (the result is false, not null).
    """
    day = parse_day(last_update)
    return F.coalesce(day >= F.lit(oldest), F.lit(False))
