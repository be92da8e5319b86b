"""The n-gram Jaccard join against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from quire.llm import signature_join


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    if 0 < len(words) < 5:
        return {tuple(words)}
    return {tuple(words[k:k + 5]) for k in range(len(words) - 4)}


def _all_pairs(rows):
    """Least reachable id per id, by comparing every pair."""
    sets = [(key, _shingles(text)) for key, text in rows]
    least = {key: key for key, _ in rows}
    links = [(a, b) for k, (a, x) in enumerate(sets) for b, y in sets[k + 1:]
             if x and y and 100 * len(x & y) >= 75 * len(x | y)]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return {key: (len(s), least[key]) for key, s in sets}


def _near_copies(seed=3):
    """Made-up texts: unrelated ones, and copies with a few changed words."""
    pick = random.Random(seed)
    words = [f"w{k}" for k in range(400)]
    rows, key = [], 1000
    for size in (6, 30, 30, 90, 90, 250):
        base = [pick.choice(words) for _ in range(size)]
        for _ in range(12):
            text = list(base)
            for _ in range(pick.randint(0, max(1, size // 25))):
                text[pick.randrange(size)] = pick.choice(words).upper()
            key -= 1
            rows.append((key, " ".join(text)))
    return rows


def test_matches_all_pairs(spark):
    rows = _near_copies() + [(1, None), (2, ""), (3, " \n\t "), (4, "one two"), (5, "ONE\ttwo"),
                             (6, "two one"), (7, "é " * 30), (8, "É " * 30), (9, "x" * 100_000)]
    found = signature_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    assert {r[0]: (r[1], r[2]) for r in found.collect()} == _all_pairs(rows)


def test_groups_over_many_pages(spark, monkeypatch):
    monkeypatch.setattr(signature_join, "PAGE", 4)
    monkeypatch.setattr(signature_join, "DELEGATES", 1)
    rows = _near_copies(5)
    found = signature_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r[0]: (r[1], r[2]) for r in found.collect()} == _all_pairs(rows)


@pytest.mark.parametrize("common", [60, 80, 86, 90])
def test_texts_from_one_template(spark, monkeypatch, common):
    monkeypatch.setattr(signature_join, "PAGE", 16)
    pick = random.Random(common)
    template = [f"t{k}" for k in range(100)]
    rows = [(k, " ".join(template[:pick.randint(common - 1, common + 1)] + [f"u{pick.randrange(10**9)}" for _ in range(100 - common)]))
            for k in range(120)]
    rows += [(200 + k, rows[k][1] + " end") for k in range(0, 120, 7)]
    found = signature_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r[0]: (r[1], r[2]) for r in found.collect()} == _all_pairs(rows)


def test_odd_rows(spark):
    rows = [(5, "a b c d e f", "x"), (5, "a b c d e f", None), (None, "a b c d e f", "y"), (None, "q", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    found = signature_join.similar_groups(docs)
    assert sorted(found.collect(), key=str) == sorted([(5, 2, 5), (5, 2, 5), (None, 2, 5), (None, 1, None)], key=str)
    assert signature_join.similar_groups(docs.limit(0)).count() == 0


def test_look_alike_texts_are_not_sent_to_every_page(spark, monkeypatch):
    monkeypatch.setattr(signature_join, "PAGE", 16)
    compared, link_page = spark.sparkContext.accumulator(0), signature_join._link_page

    def counting(width, percent):
        link = link_page(width, percent)

        def run(page):
            compared.add(len(page))
            return link(page)
        return run

    monkeypatch.setattr(signature_join, "_link_page", counting)
    # Made-up chain: each text shares about half of its shingles with the next one.
    rows = [(k, " ".join(f"w{30 * k + n}" for n in range(100))) for k in range(200)]
    rows += [(500 + k, rows[k][1] + " end") for k in range(0, 200, 20)]
    found = signature_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r[0]: (r[1], r[2]) for r in found.collect()} == _all_pairs(rows)
    assert compared.value <= 6 * len(rows)
