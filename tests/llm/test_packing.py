"""Packing: every token once, gapless sequences and hardly any padding."""

from __future__ import annotations

import os
import random
import time
from collections import Counter
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from quire.llm import slack_packing
from quire.llm.slack_packing import closest_fill, fill_windows, pack_documents


def test_closest_fill_equals_trying_all_choices():
    pick = random.Random(2)
    for _ in range(200):
        items = [pick.randint(1, 20) for _ in range(pick.randint(1, 8))]
        capacity = pick.randint(0, 60)
        best = max(sum(c) for n in range(len(items) + 1) for c in combinations(items, n) if sum(c) <= capacity)
        chosen = closest_fill({x: items.count(x) for x in items}, capacity)
        assert sum(length * count for length, count in chosen.items()) == best
        assert all(count <= items.count(length) for length, count in chosen.items())


def test_windows_hold_each_item_once():
    lengths = [random.Random(k).randint(1, 63) for k in range(500)]
    full, loose = fill_windows(lengths, 64)
    assert sorted([k for window in full for k in window] + loose) == list(range(500))
    assert all(sum(lengths[k] for k in window) == 64 for window in full)
    for place, item in enumerate(loose):  # no later item could have completed its window
        later = Counter(lengths[k] for k in loose[place + 1:])
        assert sum(x * n for x, n in closest_fill(later, 64 - lengths[item]).items()) < 64 - lengths[item]


@pytest.mark.parametrize("tokens", [700, 1023, 341])
def test_texts_of_one_length_fill_all_windows(spark, monkeypatch, tokens):
    monkeypatch.setattr(slack_packing, "encoder", lambda path: lambda text: range(int(text) - 1))
    monkeypatch.setattr(slack_packing, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    frames = [pd.DataFrame({"id": range(k, k + 1000), "text": str(tokens)}) for k in range(0, 20_000, 1000)]
    begin = time.perf_counter()
    pieces = pd.concat(slack_packing._pack("", 1024)(iter(frames)))
    assert time.perf_counter() - begin < 30
    assert pieces["length"].sum() == 20_000 * tokens and (pieces.groupby("id")["length"].sum() == tokens).all()
    sizes = pieces.groupby("sequence_id")["length"].sum()
    assert (sizes == 1024).sum() >= 20_000 * tokens // 1024 - 1
    assert all(size & size - 1 == 0 for size in sizes)


def test_every_token_is_packed_once(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    pick = random.Random(4)
    texts = [" ".join(pick.choice(["word", "Other's", "été", "42", "\n\n ", "  x"]) for _ in range(pick.randint(0, 300)))
             for _ in range(150)]
    rows = [(k, text, 0) for k, text in enumerate([*texts, None, "", "long " * 20_000, "<|endoftext|>  ",
                                           "one <|endoftext|>two  <|endoftext|><|endoftext|>\n\n <|endoftext"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int")
    pieces = pack_documents(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), window=128).toPandas()
    reader = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for key, text, _ in rows:
        own = pieces[pieces["doc_id"] == key].sort_values("start")
        ids = np.concatenate([np.frombuffer(x, "<u4") for x in own["ids"]]).tolist()
        assert ids == [*reader.encode(text or "", add_special_tokens=False).ids, 0]
        assert own["start"].tolist() == [0, *own["length"].cumsum()[:-1]] and set(own["doc_tokens"]) == {len(ids)}
    for _, sequence in pieces.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]]
        assert sequence["length"].sum() in (1, 2, 4, 8, 16, 32, 64, 128)
    assert pack_documents(docs.limit(0), os.path.join(folder, "byte_bpe_50k.tiktoken")).count() == 0
