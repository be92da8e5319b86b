"""Signature tree over sets: finds the groups of sets that overlap enough.

Leaves hold sets, each with a bitmap of its elements.  A node holds the OR of
the bitmaps below it and the range of set sizes.  Two nodes are walked down
together only while the largest overlap that their bitmaps allow could still
reach the wanted similarity.
"""

from __future__ import annotations

import numpy as np

LEAF = 16
FANOUT = 4


class _Node:
    """``spare``: the most elements of one set that share a bit with another of it."""

    def __init__(self, bits, least, most, spare, children=(), members=None):
        self.bits, self.least, self.most, self.spare = bits, least, most, spare
        self.children, self.members = children, members


def _bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    width = 256
    while width < min(2 * max(s.size for s in sets), 1 << 16):
        width *= 2
    bits = np.zeros((len(sets), width // 8), dtype=np.uint8)
    for k, s in enumerate(sets):
        flags = np.zeros(width, dtype=bool)
        flags[s & np.uint64(width - 1)] = True
        bits[k] = np.packbits(flags)
    return bits.view(np.uint64)


def _build(order, bits, sizes, spares) -> _Node:
    level = []
    for k in range(0, len(order), LEAF):
        members = order[k:k + LEAF]
        level.append(_Node(np.bitwise_or.reduce(bits[members]), sizes[members].min(),
                           sizes[members].max(), spares[members].max(), members=members))
    while len(level) > 1:
        level = [_Node(np.bitwise_or.reduce([n.bits for n in group]), min(n.least for n in group),
                       max(n.most for n in group), max(n.spare for n in group), group)
                 for group in (level[k:k + FANOUT] for k in range(0, len(level), FANOUT))]
    return level[0]


def overlap_groups(sets: list[np.ndarray], groups: np.ndarray, percent: int) -> np.ndarray:
    """Merge the given groups wherever two sets reach ``percent`` Jaccard similarity.

    ``sets`` are sorted arrays of distinct 64-bit values, none of them empty.
    ``groups`` numbers the group of each set; sets of one group aren't
    compared.  Returns each set's group after the merges.
    """
    _, parent_of = np.unique(groups, return_inverse=True)
    parent = list(range(parent_of.max() + 1 if len(sets) else 0))
    left = len(parent)

    def find(k: int) -> int:
        while parent[k] != k:
            parent[k] = k = parent[parent[k]]
        return k

    if left > 1:
        bits, sizes = _bitmaps(sets), np.array([s.size for s in sets])
        spares = sizes - np.bitwise_count(bits).sum(axis=1)
        root = _build(np.lexsort((sizes, [s[0] for s in sets])), bits, sizes, spares)
        stack = [(root, root)]
        while stack and left > 1:
            a, b = stack.pop()
            if 100 * a.most < percent * b.least or 100 * b.most < percent * a.least:
                continue
            most = min(int(np.bitwise_count(a.bits & b.bits).sum()) + min(a.spare, b.spare), a.most, b.most)
            if (100 + percent) * most < percent * (a.least + b.least):
                continue
            if a.children or b.children:
                if a is b:
                    stack += [(x, y) for k, x in enumerate(a.children) for y in a.children[k + 1:]]
                    stack += [(x, x) for x in a.children]
                elif a.children and (not b.children or a.most - a.least >= b.most - b.least):
                    stack += [(x, b) for x in a.children]
                else:
                    stack += [(a, x) for x in b.children]
                continue
            x, y = a.members, b.members
            shared = np.bitwise_count(bits[x][:, None] & bits[y][None]).sum(axis=2)
            most = shared + np.minimum(spares[x][:, None], spares[y][None])
            most = np.minimum(most, np.minimum(sizes[x][:, None], sizes[y][None]))
            able = (100 + percent) * most >= percent * (sizes[x][:, None] + sizes[y][None])
            for i, j in np.argwhere(np.triu(able, 1) if a is b else able):
                i, j = x[i], y[j]
                p, q = find(parent_of[i]), find(parent_of[j])
                if p == q:
                    continue
                both = np.sort(np.concatenate((sets[i], sets[j])))
                overlap = np.count_nonzero(both[1:] == both[:-1])
                if 100 * overlap >= percent * (both.size - overlap):
                    parent[max(p, q)] = min(p, q)
                    left -= 1
    return np.array([find(k) for k in parent_of], dtype=np.int64)
