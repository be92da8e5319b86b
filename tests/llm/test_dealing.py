"""Sharding and mixing on made-up rows."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from quire.llm.pivotal_mixing import mix_sources, mixed_copies, source_targets
from quire.llm.proportional_shards import shard_proportionally


def test_shards_are_equal_and_keep_the_mixture(spark):
    rows = [(k, ("big", "mid", None)[0 if k % 6 < 3 else 1 if k % 6 < 5 else 2], k) for k in range(1203)]
    rows += [(7, "big", 7)] * 5 + [(None, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, source string, rank long")
    found = shard_proportionally(table, 4).collect()
    assert Counter((r["doc_id"], r["source"], r["rank"]) for r in found) == Counter(rows)
    slots, mixture = defaultdict(list), Counter()
    for r in found:
        slots[r["shard"]].append(r["slot"])
        mixture[r["source"], r["shard"]] += 1
    assert sorted(slots) == [0, 1, 2, 3]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    for source, size in Counter(r[1] for r in rows).items():
        assert all(abs(mixture[source, shard] - size / 4) <= 2 for shard in range(4))
    assert sorted(found, key=str) == sorted(shard_proportionally(table.repartition(3), 4).collect(), key=str)
    assert shard_proportionally(table.limit(0), 4).count() == 0


def _targets(sizes, weights=(5, 2, 1)):
    """Share again and again what lies above three times a source's size."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % 3] for k, s in enumerate(names)}
    out, free = {}, set(names)
    left = float(sum(sizes.values()))
    while free:
        total = sum(weight[s] for s in free)
        over = {s for s in free if left * weight[s] / total > 3 * sizes[s]}
        if not over:
            return out | {s: left * weight[s] / total for s in free}
        out |= {s: 3.0 * sizes[s] for s in over}
        left -= sum(3 * sizes[s] for s in over)
        free -= over
    return out


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100}, {"a": 1, "b": 1000, "c": 5, None: 7}, {"a": 0, "b": 50}, {"a": 0}, {"B": 3, "a": 900, "é": 4, "z": 2}])
def test_targets_equal_repeated_resharing(spark, sizes):
    rows = spark.createDataFrame([(f"={s}", s, size) for s, size in sizes.items()], "source_key string, source string, size long")
    found = {r["source_key"]: r["target"] for r in source_targets(rows).collect()}
    assert found == {f"={s}": pytest.approx(target) for s, target in _targets(sizes).items()}


def test_mixture_comes_near_its_targets(spark):
    rows = [(k, "w " * (1 + k % 40), ("a", "b", None)[k % 3]) for k in range(3000)]
    rows += [(5000, None, "a"), (5001, "", "b"), (5002, "x", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumnRenamed("text", "text")
    found = mixed_copies(docs).collect()
    assert len(found) == len(rows) and all(0 <= r["copies"] <= 3 for r in found)
    taken, target = Counter(), {}
    source = {r[0]: r[2] for r in rows}
    for r in found:
        taken[source[r["doc_id"]]] += r["copies"] * r["size"]
        target[source[r["doc_id"]]] = r["target"]
    assert all(abs(taken[s] - target[s]) <= 60 for s in target)
    assert sorted(found) == sorted(mixed_copies(docs.repartition(5)).collect())
    mixed = Counter(r["doc_id"] for r in mix_sources(docs).collect())
    assert mixed == Counter({r["doc_id"]: r["copies"] for r in found if r["copies"]})
    assert mixed_copies(docs.limit(0)).count() == 0 and mix_sources(docs.limit(0)).columns == docs.columns


def test_one_long_document_does_not_spoil_a_source(spark):
    # Made-up sources, each with one document that holds much of it.
    sizes = {f"s{k}": [share * 100, *[20 + (k * j) % 30 for j in range(60)]] for k, share in enumerate((1, 5, 20, 50, 200, 700, 9, 0))}
    rows = [(k * 100 + j, "w " * size, source) for k, (source, own) in enumerate(sizes.items()) for j, size in enumerate(own)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for seed in (0, 1, 2):
        found, taken, target = mixed_copies(docs, seed=seed).collect(), Counter(), {}
        for r in found:
            source = f"s{r['doc_id'] // 100}"
            assert 0 <= r["copies"] <= 3
            taken[source] += r["copies"] * r["size"]
            target[source] = r["target"]
        reach = {s: min(abs(target[s] - min(max(target[s], c * own[0]), c * own[0] + 3 * sum(own[1:]))) for c in range(4))
                 for s, own in sizes.items()}  # how near any choice comes
        assert all(abs(taken[s] - target[s]) <= reach[s] + 50 for s in sizes), {s: (taken[s], target[s], reach[s]) for s in sizes}


def test_repeated_and_null_ids_are_mixed(spark):
    docs = spark.createDataFrame([(1, "a b", "s")] * 4 + [(None, "a b", "s")], "doc_id long, text string, source string")
    assert {r["doc_id"] for r in mix_sources(docs).collect()} == {1, None}
