"""Prefix trie over conversations: which openings they share, and how much that saves.

Each task inserts its conversations into a Z-fast trie: a compacted trie whose
nodes are found by hashing, each under the prefix at its two-fattest depth, the
depth above its parent that the largest power of two divides.  A
binary search over such depths finds where a conversation leaves the trie in a
number of look-ups that grows with the logarithm of its length.  The compacted edges are then
expanded to one row per turn, and Spark adds up the rows of all tasks.  An
opening that millions of conversations share thus gives one row per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

#: Turns in a task's trie after which it is handed on and a new one begun.
BATCH = 1 << 19
SALTS = 8
PREFIX = ["prefix_1", "prefix_2"]


class _Node:
    """Holds the depths after ``top`` up to ``end`` of a path of prefix keys."""

    __slots__ = ("parent", "top", "end", "keys", "sizes", "ending", "members", "least")

    def __init__(self, parent, top, end, keys, sizes):
        self.parent, self.top, self.end, self.keys, self.sizes = parent, top, end, keys, sizes
        self.ending, self.members, self.least = 0, 0, None


def fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that the largest power of two divides."""
    return high & -1 << (low ^ high).bit_length() - 1


class FatTrie:
    """Z-fast trie of sequences; ``keys[k]`` stands for the whole prefix of ``k + 1`` items."""

    def __init__(self):
        self.root = _Node(None, 0, 0, (), ())
        self.handles, self.edges, self.size = {}, {}, 0

    def _handle(self, node: _Node):
        return node.keys[fattest(node.top, node.end) - 1]

    def _exit(self, keys) -> tuple[_Node, _Node | None]:
        """The deepest node that is a whole prefix of ``keys``, and the edge below it that ``keys`` goes on with."""
        node, high = self.root, len(keys)
        while node.end < high:
            depth = fattest(node.end, high)
            found = self.handles.get(keys[depth - 1])
            if found is not None and found.end <= len(keys) and keys[found.end - 1] == found.keys[found.end - 1]:
                node = found
            else:
                high = depth - 1
        return node, self.edges.get(keys[node.end]) if node.end < len(keys) else None

    def _place(self, node: _Node) -> None:
        self.edges[node.keys[node.top]] = self.handles[self._handle(node)] = node

    def add(self, member: int, keys, sizes) -> None:
        """Insert one sequence, whose items have the given sizes."""
        node, edge = self._exit(keys)
        if edge is not None:
            low, high = edge.top + 1, min(edge.end, len(keys))
            while low < high:  # the last depth at which both agree
                middle = (low + high + 1) // 2
                if edge.keys[middle - 1] == keys[middle - 1]:
                    low = middle
                else:
                    high = middle - 1
            node = _Node(edge.parent, edge.top, low, edge.keys, edge.sizes)
            del self.handles[self._handle(edge)]
            edge.parent, edge.top = node, low
            self._place(node)
            self._place(edge)
        if node.end < len(keys):
            node = _Node(node, node.end, len(keys), keys, sizes)
            self._place(node)
            self.size += len(keys)
        node.ending += 1
        node.least = member if node.least is None else min(member, node.least)

    def expand(self) -> Iterator[tuple]:
        """``(depth, key, parent's key, size, members, ending, least)`` for every depth of every edge."""
        nodes = sorted(self.edges.values(), key=lambda node: -node.end)
        for node in nodes:
            node.members += node.ending
            node.parent.members += node.members
            if node.parent.least is None or node.least < node.parent.least:
                node.parent.least = node.least
            for k in range(node.top, node.end):
                yield (k, node.keys[k], node.keys[k - 1] if k else None, node.sizes[k], node.members,
                       node.ending if k == node.end - 1 else 0, node.least)


def conversation_prefixes(turns: DataFrame, others: DataFrame | None = None, id_col: str = "conv_id",
                          turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation and number of first turns, from 0 to all.

    ``conversation`` and ``depth`` name the row.  ``prefix_1`` and ``prefix_2`` are equal for equal
    openings, ``chars`` counts the code points of the last turn's text and
    ``ends`` marks whole conversations.  ``others`` may list further ids, of conversations
    without turns.  Turns are in order of ``turn_col``, null first; ties are in
    order of role, then of a hash of the text.  A null role or text is empty.
    Rows with a null id are left out, and other columns are ignored.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    ids = turns.select(F.col(id_col).alias("conversation"))
    if others is not None:
        ids = ids.union(others.select(id_col))
    ids = ids.distinct().where("conversation is not null")
    in_order = Window.partitionBy("conversation").orderBy(F.asc_nulls_first("turn"), "role", "hash_1", "hash_2")
    rows = turns.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("conversation"), F.col(turn_col).alias("turn"), role.alias("role"),
                        F.xxhash64(F.lit(1), text).alias("hash_1"), F.xxhash64(F.lit(2), text).alias("hash_2"),
                        F.char_length(text).cast("long").alias("chars")).withColumn("depth", F.row_number().over(in_order))
    # The turns' hashes know their place, so their running XOR stands for the sequence.
    so_far = Window.partitionBy("conversation").orderBy("depth")
    keys = [F.bit_xor(F.xxhash64(F.lit(k), "depth", "role", "hash_1", "hash_2")).over(so_far).alias(PREFIX[k - 1])
            for k in (1, 2)]
    rows = rows.select("conversation", "depth", *keys, "chars").union(
        ids.select("conversation", F.lit(0), *[F.lit(0).cast("long")] * 3))
    last = F.max("depth").over(Window.partitionBy("conversation"))
    return rows.withColumn("ends", F.col("depth") == last)


def _tries(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Trie rows of the conversations, which come in order with all their prefixes."""
    columns = ["depth", *PREFIX, "parent_1", "parent_2", "chars", "n_convs", "n_ending", "conv_id"]

    def rows(trie):
        found = pd.DataFrame(trie.expand(), columns=["depth", "key", "parent", "chars", "n_convs", "n_ending", "conv_id"])
        pairs = np.array(found["key"].tolist(), dtype=np.int64).reshape(-1, 2)
        above = np.array([p or (0, 0) for p in found["parent"]], dtype=np.int64).reshape(-1, 2)
        return found.assign(prefix_1=pairs[:, 0], prefix_2=pairs[:, 1], parent_1=above[:, 0], parent_2=above[:, 1])[columns]

    trie, keys, sizes = FatTrie(), [], []
    for frame in frames:
        pairs = list(zip(frame["prefix_1"].tolist(), frame["prefix_2"].tolist()))
        chars, start = frame["chars"].tolist(), 0
        for end in np.flatnonzero(frame["ends"].to_numpy()).tolist():
            trie.add(int(frame["conversation"].iat[end]), keys + pairs[start:end + 1], sizes + chars[start:end + 1])
            keys, sizes, start = [], [], end + 1
        keys, sizes = keys + pairs[start:], sizes + chars[start:]
        if trie.size > BATCH:
            yield rows(trie)
            trie = FatTrie()
    yield rows(trie)


def prefix_nodes(prefixes: DataFrame) -> DataFrame:
    """The trie's nodes: one row per distinct opening among ``conversation_prefixes``.

    * ``conv_id``: the least conversation with this opening, and ``depth``, its number of turns;
    * ``parent_conv_id``: the same of the opening that is one turn shorter, null at the root;
    * ``n_convs``, ``n_children``, ``n_leaves``: conversations with this opening,
      openings one turn longer, and openings that nothing goes on from, at or below the node;
    * ``saved_chars``: over the node and all below it, the characters of their last turns
      that needn't be stored again because conversations share them;
    * ``prefix_1``, ``prefix_2``: the opening's key.

    No conversations give no nodes.  A conversation is whole in one task.
    Ids are long.
    """
    schema = ("depth int, prefix_1 long, prefix_2 long, parent_1 long, parent_2 long, chars long, "
              "n_convs long, n_ending long, conv_id long")
    nodes = (prefixes.repartition("conversation").sortWithinPartitions("conversation", "depth").mapInPandas(_tries, schema)
             .groupBy("depth", *PREFIX).agg(
                 F.min("conv_id").alias("conv_id"), F.max("parent_1").alias("parent_1"), F.max("parent_2").alias("parent_2"),
                 F.max("chars").alias("chars"), F.sum("n_convs").alias("n_convs"), F.sum("n_ending").alias("n_ending")))

    # The nodes with one conv_id are the last part of that conversation's path.
    path = Window.partitionBy("conv_id")
    below = path.orderBy(F.desc("depth"))
    nodes = nodes.select(
        "conv_id", "depth", *PREFIX, "parent_1", "parent_2", "n_convs",
        (F.col("depth") == F.min("depth").over(path)).alias("first"), (F.col("depth") < F.max("depth").over(path)).alias("goes_on"),
        F.sum((F.col("n_convs") - 1) * F.col("chars")).over(below).alias("saved"),
        F.sum((F.col("n_convs") == F.col("n_ending")).cast("long")).over(below).alias("leaves")).checkpoint()

    # What a path holds counts for all openings above it, which its conversation has too.
    tops = nodes.where("first").select(F.col("conv_id").alias("conversation"), F.col("depth").alias("top"), "saved", "leaves")
    above = (prefixes.join(tops, "conversation").where("depth < top").groupBy("depth", *PREFIX)
             .agg(F.sum("saved").alias("more_saved"), F.sum("leaves").alias("more_leaves"),
                  F.count_if(F.col("depth") == F.col("top") - 1).alias("branches")))
    nodes = nodes.join(above, ["depth", *PREFIX], "left").fillna(0, ["more_saved", "more_leaves", "branches"]).checkpoint()

    # One opening may have very many branches, so these are spread over tasks.
    parents = nodes.where("branches > 0").select(
        F.col("depth").alias("above"), F.col("prefix_1").alias("parent_1"), F.col("prefix_2").alias("parent_2"),
        F.col("conv_id").alias("parent_conv_id"), F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    branches = (nodes.where("first and depth > 0").withColumn("above", F.col("depth") - 1)
                .withColumn("salt", F.pmod(F.xxhash64("conv_id"), F.lit(SALTS)).cast("int"))
                .join(parents, ["above", "parent_1", "parent_2", "salt"]))
    within = nodes.where("not first or depth = 0").withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.col("conv_id")))
    columns = ["conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
               (F.col("branches") + F.col("goes_on").cast("long")).alias("n_children"),
               (F.col("leaves") + F.col("more_leaves")).alias("n_leaves"),
               (F.col("saved") + F.col("more_saved")).alias("saved_chars"), *PREFIX]
    return branches.select(columns).union(within.select(columns))


def id_digests(members: DataFrame, keys: list[str], id_col: str) -> DataFrame:
    """``ids_sha256`` of each group's distinct ids, in order and joined by commas.

    Ids are joined in blocks first, and a group's blocks then pass through the
    digest one by one, so a group of any size needs little memory.
    """
    blocks = (members.groupBy(*keys, F.shiftright(id_col, 14).alias("block"))
              .agg(F.array_join(F.sort_array(F.collect_set(id_col)), ",").alias("ids")))

    def digests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, digest = None, None
        for frame in frames:
            done = []
            for *key, ids in zip(*(frame[c].tolist() for c in keys), frame["ids"]):
                if key == group:
                    digest.update(b",")
                else:
                    if group:
                        done.append((*group, digest.hexdigest()))
                    group, digest = key, hashlib.sha256()
                digest.update(ids.encode())
            yield pd.DataFrame(done, columns=[*keys, "ids_sha256"])
        if group:
            yield pd.DataFrame([(*group, digest.hexdigest())], columns=[*keys, "ids_sha256"])

    kinds = dict(members.dtypes)
    return blocks.repartition(*keys).sortWithinPartitions(*keys, "block").mapInPandas(
        digests, ", ".join(f"{c} {kinds[c]}" for c in keys) + ", ids_sha256 string")


def shared_openings(turns: DataFrame, others: DataFrame | None = None) -> DataFrame:
    """The nodes of the conversations' prefix trie, and ``ends_sha256`` of the conversations that end at each.

    Takes what ``conversation_prefixes`` takes.
    """
    prefixes = conversation_prefixes(turns, others).checkpoint()
    ends = id_digests(prefixes.where("ends"), PREFIX, "conversation")
    none = F.lit(hashlib.sha256().hexdigest())
    return prefix_nodes(prefixes).join(ends, PREFIX, "left").withColumn(
        "ends_sha256", F.coalesce("ids_sha256", none)).drop(*PREFIX, "ids_sha256")
