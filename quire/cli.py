"""Command-line runner: ``python -m quire <job> --base DIR [--out DIR] [--param K=V]``.

Runs one named job over the tables under ``--base`` and either shows the
first rows or writes the whole result (Parquet, JSON lines or CSV) to
``--out``.  ``python -m quire --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import ast
import datetime as dt
import inspect
import re
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every public job of the plan and streaming modules, by name."""
    from quire.plans import archive, bestsellers, dashboard, ingest, models, players, pricing
    from quire.streaming import (ingest as landing_stream, keyword_counts, listing_quotes, new_sections, price_drops,
                                 price_history, price_refresh, quote_failures)
    found: dict[str, Callable[..., DataFrame]] = {}
    for module in (archive, bestsellers, pricing, players, ingest, models, dashboard):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "base_dir"]:
                    found[name] = fn
    for fn in (landing_stream.stream_landing_ingest, keyword_counts.stream_keyword_month_counts,
               price_refresh.stream_price_refresh, price_history.price_snapshot_history,
               quote_failures.quote_failures_by_hour, price_drops.price_drop_alerts, listing_quotes.quotes_after_listing,
               new_sections.classify_new_articles):
        found[fn.__name__] = fn
    for helper in ("default_model_root", "saved_model_dir"):
        found.pop(helper, None)
    return found


def typed(text: str, default: object) -> object:
    """A command-line value as the job wants it.

    It stays text where the default is text or absent.  Otherwise dates
    (``2025-01-15``), numbers and lists (``1,2``) are recognised.
    """
    if isinstance(default, str) and not re.fullmatch(r"\d{4}-\d\d-\d\d", default) or default is inspect.Parameter.empty:
        return text
    if isinstance(default, (list, tuple)) or "," in text:
        return [typed(part, None) for part in text.split(",") if part]
    if re.fullmatch(r"\d{4}-\d\d-\d\d", text):
        return text if isinstance(default, str) else dt.date.fromisoformat(text)
    try:
        return ast.literal_eval(text)
    except (SyntaxError, ValueError):
        return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="quire", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    parser.add_argument("--base", help="folder holding the stored tables")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                        help="job parameter, such as article_id=... (repeatable)")
    args = parser.parse_args(argv)

    catalogue = jobs()
    if args.list:
        print("\n".join(sorted(catalogue)))
        return 0
    if not args.job or args.job not in catalogue or not args.base:
        parser.error("give a job from --list and --base")

    from quire.session import build_session
    spark = build_session(args.master)
    kinds = inspect.signature(catalogue[args.job]).parameters
    params = {name: typed(value, kinds[name].default) for name, value in (p.split("=", 1) for p in args.param)}
    result = catalogue[args.job](spark, args.base, **params)
    if args.out:
        result.write.mode("errorifexists").format(args.format).save(args.out)
    else:
        result.show(args.rows, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
