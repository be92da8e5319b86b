"""Date and time column expressions.

Publication times arrive as text such as ``2024-01-31T05:00:00+0000``.  They
are parsed strictly: anything that is not exactly that shape, or names an
impossible date, becomes null rather than failing the job.  Calendar parts
are taken in the session time zone, which the jobs set to UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F

# The only accepted shape of a publication time: date, 'T', time, 4-digit offset.
PUB_DATE_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{4}$"
PUB_DATE_PATTERN = "yyyy-MM-dd'T'HH:mm:ssZ"
DAY_SHAPE = r"^\d{4}-\d{2}-\d{2}$"
DAY_PATTERN = "yyyy-MM-dd"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_pub_ts(c: Column | str) -> Column:
    """UTC timestamp of a publication time text; null when it does not parse."""
    c = _col(c)
    return F.when(c.rlike(PUB_DATE_SHAPE),
                  F.try_to_timestamp(c, F.lit(PUB_DATE_PATTERN)))


def parse_day(c: Column | str) -> Column:
    """DATE of a ``yyyy-MM-dd`` text; null for any other form."""
    c = _col(c)
    return F.when(c.rlike(DAY_SHAPE),
                  F.to_date(F.try_to_timestamp(c, F.lit(DAY_PATTERN))))


def sunday_week(c: Column | str) -> Column:
    """Week of the year with weeks starting on Sunday (0 to 53).

    Days before the year's first Sunday are week 0; the first Sunday starts
    week 1.  Spark's ``weekofyear`` is the ISO week and cannot be used.
    """
    c = _col(c)
    return F.floor((F.dayofyear(c) + 7 - F.dayofweek(c)) / 7).cast("int")


def year_month(year: Column | str, month: Column | str, sep: str = "/") -> Column:
    """Zero-padded period label such as ``2024/02``."""
    return F.format_string(f"%04d{sep}%02d", _col(year), _col(month))


def in_range(c: Column | str, start, end, inclusive_end: bool = False) -> Column:
    """``start <= c < end`` (or ``<= end``); bounds may be Python values or columns."""
    c = _col(c)
    lo, hi = _bound(start), _bound(end)
    return (c >= lo) & ((c <= hi) if inclusive_end else (c < hi))


def _bound(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        return ts_bound(value)
    return F.lit(value)


def ts_bound(value: str | dt.date | dt.datetime) -> Column:
    """A timestamp literal from ``yyyy-MM-dd`` text, a date or a naive datetime.

    The value is passed as text, so Spark reads it in the session time zone
    (UTC) whatever the local time zone of the driver process.
    """
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = value
    return F.to_timestamp(F.lit(text))


def day_bound(value: str | dt.date) -> Column:
    """A date literal from ``yyyy-MM-dd`` text or a date."""
    if isinstance(value, dt.date):
        return F.lit(value)
    return F.to_date(F.lit(value))


def month_bounds(y0: int, m0: int, y1: int, m1: int) -> tuple[dt.date, dt.date]:
    """First day of the earlier month and first day after the later month.

    The two months may be given in either order; the result always covers
    whole months, 29 February included, as a half-open ``[start, end)`` range.
    """
    a, b = sorted([(y0, m0), (y1, m1)])
    start = dt.date(a[0], a[1], 1)
    end = dt.date(b[0] + (b[1] // 12), b[1] % 12 + 1, 1)
    return start, end


def months_back(as_of: dt.date, n: int) -> list[tuple[int, int]]:
    """The month of ``as_of`` and the ``n - 1`` months before it, oldest first."""
    out = []
    y, m = as_of.year, as_of.month
    for _ in range(n):
        out.append((y, m))
        y, m = (y - 1, 12) if m == 1 else (y, m - 1)
    return out[::-1]


def sundays_between(spark, start: dt.date | str, end: dt.date | str):
    """One row per Sunday in ``[start, end]`` (column ``day``); empty when none.

    The calendar of weekly list dates, built by ``sequence`` on one row.
    """
    first = F.next_day(F.date_sub(day_bound(start), 1), "Sun")
    last = day_bound(end)
    days = F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 7 DAYS"))) \
            .otherwise(F.array().cast("array<date>"))
    return spark.range(1).select(F.explode(days).alias("day"))
