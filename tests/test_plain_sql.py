"""Every job with a plain-SQL statement returns exactly what the statement returns."""

from __future__ import annotations

import pytest

from quire.plans import (archive, bestsellers, ingest, models, players, pricing, plain_sql,
                         plain_sql_names)
from quire.streaming import (keyword_counts, listing_quotes, price_drops, price_history, price_refresh,
                             quote_failures)
from tests.compare import assert_same_rows, duckdb_rows, spark_rows

PLAN_MODULES = (archive, bestsellers, pricing, players, ingest, models, keyword_counts,
                price_history, price_refresh, quote_failures, price_drops, listing_quotes)


def job(name: str):
    for module in PLAN_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", plain_sql_names())
def test_job_matches_sql(spark, name, sample):
    from tests.conftest import data_dir
    base = data_dir(sample)
    df = job(name)(spark, base)
    cols, expected = duckdb_rows(plain_sql(name), base)
    assert df.columns == cols, (df.columns, cols)
    assert_same_rows(spark_rows(df), expected, f"{name}@{sample}")
