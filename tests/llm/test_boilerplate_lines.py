"""Widespread lines against exact counts of distinct sites."""

from __future__ import annotations

import random
from collections import defaultdict

from quire.llm.boilerplate_lines import remove_widespread_lines


def test_matches_exact_site_counts(spark):
    pick = random.Random(6)
    shared = {f"shared line {k}": pick.randint(1, 60) for k in range(40)}  # line: number of sites
    docs = [[k, [], f"site{k % 60}"] for k in range(240)]
    for line, sites in shared.items():
        for site in range(sites):
            docs[site + 60 * pick.randrange(4)][1].append(line)
    rows = [(k, "\n".join([f"own {k}", *lines, ""]), site) for k, lines, site in docs]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first = {line: min(k for k, lines, _ in docs if line in lines) for line in shared}
    found = {r["doc_id"]: r for r in remove_widespread_lines(table, 30).collect()}
    for key, lines, _ in docs:
        kept = [x for x in lines if shared[x] < 30 or first[x] == key]
        assert found[key]["text"] == "\n".join([f"own {key}", *kept, ""])
        assert found[key]["removed_lines"] == len(lines) - len(kept)


def test_odd_rows(spark):
    rows = [(1, "a\n a \n\nb", "s", 9), (2, "a", "t", 9), (3, "a\n\n", None, 9), (4, None, "u", None), (None, "a", "u", 9), (5, "", "v", 9)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, removed_lines int")
    found = remove_widespread_lines(table, 2)
    assert found.columns == table.columns
    assert {r["doc_id"]: (r["text"], r["removed_lines"]) for r in found.collect()} == {
        1: ("a\n a \n\nb", 0), 2: ("", 1), 3: ("\n", 1), 4: (None, 0), None: ("a", 0), 5: ("", 0)}
    assert remove_widespread_lines(table.limit(0)).count() == 0


def _copied_passages(texts, width=50):
    """The sets of four or more documents that share ``width`` words in a row."""
    holders = defaultdict(set)
    for key, text in texts.items():
        words = (text or "").split()
        for k in range(len(words) - width + 1):
            holders[tuple(words[k:k + width])].add(key)
    return {frozenset(keys) for keys in holders.values() if len(keys) >= 4}


def test_default_removes_copied_passages_and_spares_clean_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    good = {r[0] for r in spark.read.parquet(f"{sf001}/labels.parquet").where("quality = 1").select("doc_id").collect()}
    before = {r["doc_id"]: r["text"] for r in docs.collect()}
    after = {r["doc_id"]: r["text"] for r in remove_widespread_lines(docs).collect()}
    copied = _copied_passages(before)
    assert len(copied) >= 8 and len(_copied_passages(after)) <= len(copied) / 4
    clean = good - set().union(*copied)
    words, left = (sum(len((texts[key] or "").split()) for key in clean) for texts in (before, after))
    assert left >= 0.98 * words
    assert all((after[key] or "").strip() for key in clean if (before[key] or "").strip())


def test_default_needs_four_sites_in_a_table_of_any_size(spark):
    rows = [(k, f"own {k}\non four sites" + "\non three sites" * (k < 3), f"site{k}") for k in range(4)]
    found = remove_widespread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r["doc_id"]: r["text"] for r in found} == {
        0: rows[0][1], 1: "own 1\non three sites", 2: "own 2\non three sites", 3: "own 3"}
