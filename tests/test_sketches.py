"""Approximate summaries stay within their stated error against exact answers."""

from __future__ import annotations

from collections import Counter

import pytest

from quire.functions.dates import parse_pub_ts
from quire.plans import archive
from quire.sources.tables import read_table
from pyspark.sql import functions as F


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_distinct_keywords_within_five_percent(spark, sample):
    from tests.conftest import data_dir
    base = data_dir(sample)
    rows = (read_table(spark, base, "articles")
            .select(parse_pub_ts("pub_date").alias("ts"), "keywords").collect())
    exact: dict[tuple[int, int], set] = {}
    for r in rows:
        if r.ts is None:
            continue
        values = exact.setdefault((r.ts.year, r.ts.month), set())
        values.update(k.value for k in (r.keywords or []) if k.value is not None)
    got = {(r.year, r.month): r.est_distinct
           for r in archive.approx_distinct_keywords(spark, base).collect()}
    assert got.keys() == exact.keys()
    for key, values in exact.items():
        n = len(values)
        assert (got[key] == 0) if n == 0 else abs(got[key] - n) <= 0.05 * n


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_quantiles_within_one_percent_rank(spark, sample):
    from tests.conftest import data_dir
    base = data_dir(sample)
    rows = (read_table(spark, base, "articles")
            .filter(F.col("section_name").isNotNull() & F.col("word_count").isNotNull())
            .select("section_name", "word_count").collect())
    by_section: dict[str, list[int]] = {}
    for r in rows:
        by_section.setdefault(r.section_name, []).append(r.word_count)
    for r in archive.approx_word_count_quantiles(spark, base).collect():
        values = by_section[r.section_name]
        assert r.n == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            below = sum(1 for x in values if x < v) / len(values)
            at_most = sum(1 for x in values if x <= v) / len(values)
            # v is a valid q-quantile up to 1% rank error.
            assert below <= q + 0.01 and at_most >= q - 0.01


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_top_keywords_error_bounds(spark, sample):
    from tests.conftest import data_dir
    base = data_dir(sample)
    counts = Counter(k.value for r in read_table(spark, base, "articles").collect()
                     for k in (r.keywords or []) if k.value is not None)
    total = sum(counts.values())
    got = archive.approx_top_keywords(spark, base).collect()
    assert len(got) == min(20, len(counts))
    for r in got:
        assert abs(r.est_count - counts[r.keyword]) <= 0.001 * total
    twentieth = sorted(counts.values(), reverse=True)[min(20, len(counts)) - 1]
    shown = {r.keyword for r in got}
    for value, n in counts.items():
        if value not in shown:
            assert n <= twentieth + 0.002 * total


def test_no_articles_have_no_keywords(spark, odd):
    from quire.operators import sketches
    none = read_table(spark, odd, "articles").limit(0)
    assert sketches.approx_top_keywords(none).collect() == []
    assert sketches.approx_distinct_keywords(none).collect() == []
