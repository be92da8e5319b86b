"""M-tree search against all inner products."""

from __future__ import annotations

import numpy as np
import pytest

from quire.llm import metric_search
from quire.llm.metric_search import top_inner_products


@pytest.mark.parametrize("blocks", [False, True])
def test_matches_all_inner_products(spark, monkeypatch, blocks):
    if blocks:
        monkeypatch.setattr(metric_search, "BLOCK", 300)
        monkeypatch.setattr(metric_search, "QUERY_BLOCK", 8)
    random = np.random.default_rng(2)
    vectors = random.integers(-6, 7, (900, 5)) * random.integers(1, 9, (900, 1))
    vectors[200:420] = vectors[7]  # many equal vectors, so ties at the cut
    rows = [(int(k), v.tolist(), "x") for k, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "id long, vector array<long>, score string")
    found = top_inner_products(table, table.where("id % 30 = 0"), 10).collect()
    scores = vectors @ vectors.T
    for key in range(0, 900, 30):
        best = [k for k in np.lexsort((np.arange(900), -scores[key])) if k != key][:10]
        got = sorted((r["rank"], r["id"], r["score"]) for r in found if r["query_id"] == key)
        assert got == [(n + 1, k, scores[key, k]) for n, k in enumerate(best)]


def test_blocks_meet_their_queries_over_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(metric_search, "BLOCK", 100)
    settings = {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    table = spark.range(800).selectExpr("id", "array(id) AS vector")
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = top_inner_products(table, table.where("id = 3"), 10).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted((r["rank"], r["id"], r["score"]) for r in found) == [(n + 1, 799 - n, 3 * (799 - n)) for n in range(10)]


def test_odd_rows(spark):
    rows = [(1, [1, 2]), (2, [3]), (3, None), (None, [1]), (4, []), (5, [0, 0, 7])]
    table = spark.createDataFrame(rows, "id long, vector array<long>")
    found = top_inner_products(table, table.where("id = 1 or id = 3"), 10).collect()
    assert [(r["query_id"], r["rank"], r["id"], r["score"]) for r in sorted(found)] == [(1, 1, 2, 3), (1, 2, 4, 0), (1, 3, 5, 0)]
    assert top_inner_products(table.limit(0), table, 3).count() == 0
    assert top_inner_products(table, table.limit(0), 3).count() == 0
