"""Packs tokenised documents into fixed windows with hardly any padding.

A document's full windows are cut off first.  What remains of each document is
an item shorter than a window.  For every window the longest item left is
taken, and a subset-sum over the other lengths finds the choice that comes
closest to filling the rest.  Items of a block that no window can hold exactly are joined
and cut at window ends, and the last rest of a task at powers of two.
"""

from __future__ import annotations

import base64
import os
import re
from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

END_OF_TEXT = 0
#: Written out in a text, this is one token of its own, which the rank file doesn't list.
SPECIAL = {"<|endoftext|>": 50256}
BLOCK = 4096
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
#: Looking ahead is slow, and only runs of white space need it.
SPLIT, SPLIT_RUNS = WORDS + r"|\s+", WORDS + r"|\s+(?!\S)|\s+"
_RUN = re.compile(r"\s\s")
_encoders: dict[str, Callable[[str], list[int]]] = {}


def encoder(ranks_path: str) -> Callable[[str], list[int]]:
    """Text to token ids by the byte-level BPE of a rank file, loaded once per Python process."""
    if ranks_path not in _encoders:
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        plain, runs = (tiktoken.Encoding(os.path.basename(ranks_path), pat_str=split, mergeable_ranks=ranks,
                                         special_tokens=SPECIAL) for split in (SPLIT, SPLIT_RUNS))
        _encoders[ranks_path] = lambda text: (runs if _RUN.search(text) else plain).encode(text, allowed_special="all")
    return _encoders[ranks_path]


def closest_fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many items of each length come closest to ``capacity`` without passing it.

    Bit ``s`` of ``reach`` tells whether some choice of items sums to ``s``.
    """
    reach, steps, mask = 1, [], (1 << (capacity + 1)) - 1
    for length in sorted((k for k in counts if k <= capacity), reverse=True):
        left, group = min(counts[length], capacity // length), 1
        while left > 0 and not reach >> capacity & 1:
            group = min(group, left)
            steps.append((length, group, reach))
            reach |= reach << group * length & mask
            left -= group
            group *= 2
    total, chosen = reach.bit_length() - 1, defaultdict(int)
    for length, group, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += group
            total -= group * length
    return dict(chosen)


def fill_windows(lengths: list[int], window: int) -> tuple[list[list[int]], list[int]]:
    """Item numbers of each exactly filled window, and of the items that none could hold exactly."""
    items = defaultdict(list)
    for number, length in enumerate(lengths):
        items[length].append(number)
    full, loose = [], []
    while items:
        longest = max(items)
        counts = {length: len(numbers) for length, numbers in items.items()}
        counts[longest] -= 1
        chosen = closest_fill(counts, window - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        if sum(length * count for length, count in chosen.items()) == window:
            for _ in range(min(len(items[length]) // count for length, count in chosen.items())):
                full.append([items[length].pop() for length, count in chosen.items() for _ in range(count)])
        else:
            loose.append(items[longest].pop())
        items = defaultdict(list, {length: numbers for length, numbers in items.items() if numbers})
    return full, loose


def _pack(ranks_path: str, window: int):
    columns = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def run(frames):
        encode = encoder(ranks_path)
        sequence = TaskContext.get().partitionId() << 40
        waiting, rows = [], []

        def put(pieces):
            nonlocal sequence
            offset = 0
            for key, start, ids, total in pieces:
                rows.append((key, start, ids.size, ids.tobytes(), total, sequence, offset))
                offset += ids.size
            sequence += 1

        def settle(least):
            """Pack what waits; less than ``least`` ids stay."""
            full, loose = fill_windows([piece[2].size for piece in waiting], window)
            for numbers in full:
                put([waiting[k] for k in numbers])
            waiting[:] = [waiting[k] for k in loose]
            total = sum(piece[2].size for piece in waiting)
            while total >= least:
                room = size = min(window, 1 << total.bit_length() - 1)
                pieces = []
                while room:
                    key, start, ids, tokens = waiting.pop()
                    pieces.append((key, start, ids[:room], tokens))
                    if ids.size > room:
                        waiting.append((key, start + room, ids[room:], tokens))
                    room -= pieces[-1][2].size
                put(pieces)
                total -= size

        def ready():
            out = pd.DataFrame(rows, columns=columns)
            rows.clear()
            return out

        for frame in frames:
            for key, text in zip(frame["id"], frame["text"]):
                ids = np.array([*encode(text or ""), END_OF_TEXT], dtype="<u4")
                cut = ids.size - ids.size % window
                for start in range(0, cut, window):
                    put([(key, start, ids[start:start + window], ids.size)])
                if cut < ids.size:
                    waiting.append((key, cut, ids[cut:].copy(), ids.size))
                if len(waiting) >= BLOCK:
                    settle(window)
                if len(rows) >= BLOCK:
                    yield ready()
        settle(1)
        yield ready()
    return run


def pack_documents(docs: DataFrame, ranks_path: str, window: int = 1024,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of the tokenised texts, dealt into sequences of at most ``window`` tokens.

    Each text gives its token ids and one closing id 0; a null text is empty.
    A row holds one piece: ``start`` and ``length`` in its document's ids, the
    ``ids`` as little-endian unsigned 32-bit numbers, the document's
    ``doc_tokens``, and its place (``sequence_id``, ``offset``).  Every id lies
    in exactly one piece.  Sequences are full, or a power of two long.  Each
    task packs its own rows, so nothing is shuffled.  ``window`` is a power of
    two.  Repeated rows are packed as often as they occur; other columns are
    dropped.  ``ranks_path`` is a byte-level BPE rank file that every executor has.
    """
    kind = dict(docs.dtypes)[id_col]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = (f"id {kind}, start long, length long, ids binary, doc_tokens long, "
              "sequence_id long, offset long")
    return rows.mapInPandas(_pack(ranks_path, window), schema).withColumnRenamed("id", id_col)
