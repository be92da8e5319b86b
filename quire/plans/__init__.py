"""Named jobs: each reads the stored tables under a base folder and returns a DataFrame.

Every job function takes ``(spark, base_dir)`` plus keyword parameters with
the defaults the reports use.  Jobs that write (snapshots, loaded tables,
exports) write under the session's shared folder and return what they wrote.
"""

from __future__ import annotations

from importlib import resources


_SQL_PACKAGES = ("quire.plans", "quire.streaming", "quire.ml")


def _sql_files():
    for package in _SQL_PACKAGES:
        folder = resources.files(package).joinpath("sql")
        if folder.is_dir():
            for entry in folder.iterdir():
                if entry.name.endswith(".sql"):
                    yield entry.name[:-4], entry


def plain_sql(name: str) -> str:
    """Plain SQL stating what job ``name`` returns, over tables named as stored.

    The statements live beside the jobs' code, are written for an embedded
    SQL engine (DuckDB) and are used by the test-suite to cross-check the
    Spark jobs.
    """
    for found, entry in _sql_files():
        if found == name:
            return entry.read_text()
    raise KeyError(name)


def plain_sql_names() -> list[str]:
    return sorted(name for name, _ in _sql_files())
