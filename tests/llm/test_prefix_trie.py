"""The conversation trie against a dictionary of all openings."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from quire.llm import prefix_trie
from quire.llm.prefix_trie import FatTrie, id_digests, shared_openings


def test_trie_rows_equal_counting_every_prefix():
    pick = random.Random(8)
    for _ in range(300):
        most, letters = pick.choice([(3, "ab"), (12, "ab"), (40, "a"), (40, "aaaaaaaab")])
        words = ["".join(pick.choices(letters, k=pick.randint(1, most))) for _ in range(pick.randint(1, 25))]
        trie, want = FatTrie(), defaultdict(lambda: [0, 0, 99])
        for number, word in enumerate(words):
            trie.add(number, [word[:k + 1] for k in range(len(word))], [1] * len(word))
            for k in range(len(word)):
                node = want[word[:k + 1]]
                node[0] += 1
                node[1] += k == len(word) - 1
                node[2] = min(node[2], number)
        got = {key: [members, ending, least] for _, key, _, _, members, ending, least in trie.expand()}
        assert got == want


def expected(conversations):
    """Every opening with its figures; ``conversations`` maps ids to lists of (role, text)."""
    members = defaultdict(list)
    for key in sorted(conversations):
        turns = conversations[key]
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(key)
    children, below = defaultdict(int), defaultdict(lambda: [0, 0])
    for opening in members:
        if opening:
            children[opening[:-1]] += 1
    for opening, ids in members.items():
        saved = (len(ids) - 1) * len(opening[-1][1]) if opening else 0
        for depth in range(len(opening) + 1):
            below[opening[:depth]][0] += opening not in children
            below[opening[:depth]][1] += saved
    rows = []
    for opening, ids in members.items():
        ends = ",".join(str(k) for k in ids if len(conversations[k]) == len(opening))
        rows.append((ids[0], len(opening), members[opening[:-1]][0] if opening else None, len(ids), children[opening],
                     *below[opening], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows)


@pytest.mark.parametrize("batch", [1 << 19, 20])
def test_openings_equal_listing_them_all(spark, monkeypatch, batch):
    monkeypatch.setattr(prefix_trie, "BATCH", batch)
    pick = random.Random(5)
    # Made-up turns.
    things = [("user", "hi"), ("user", ""), ("", "hi"), ("assistant", "été 🙂"), ("assistant", "hi")]
    talks = {}
    for key in range(400):
        start = talks[pick.randrange(key)] if key and pick.random() < 0.8 else []
        talks[key] = start[:pick.randint(0, len(start))] + pick.choices(things, k=pick.randint(0, 4))
    talks[70_000] = talks[3]
    talks[70_001] = [("user", "on and on")] * 300
    talks[90_000_000_000] = talks[70_001][:299]
    rows = [(key, turn, role or None, text or None, "x") for key, turns in talks.items() for turn, (role, text) in enumerate(turns)]
    pick.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "hi", "x")], "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(key,) for key in talks], "conv_id long")
    assert sorted(map(tuple, shared_openings(turns, ids).collect())) == expected(talks)


def test_odd_turns(spark):
    rows = [(5, None, "b", "1"), (5, 1, "a", "2"), (5, None, "a", "3"), (6, 0, "a", "3"), (6, 0, "a", "3")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    talks = {5: [("a", "3"), ("b", "1"), ("a", "2")], 6: [("a", "3"), ("a", "3")]}
    assert sorted(map(tuple, shared_openings(turns).collect())) == expected(talks)
    assert shared_openings(turns.limit(0)).count() == 0


def test_digests_cover_blocks_in_order(spark):
    ids = spark.range(0, 100_000, 3).selectExpr("id % 2 as kind", "id", "1 as block").union(spark.sql("select 1L, 3L, 1"))
    found = {r["kind"]: r["ids_sha256"] for r in id_digests(ids, ["kind"], "id").collect()}
    assert found == {kind: hashlib.sha256(",".join(str(k) for k in range(0, 100_000, 3) if k % 2 == kind).encode()).hexdigest()
                     for kind in (0, 1)}
