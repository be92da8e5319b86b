"""Rearranges texts for training models to fill in a missing middle.

A text is cut at line ends into a prefix, a middle and a suffix, and the middle
moves to the end, behind markers.  All texts of a batch are cut and put
together at once with Arrow's compute functions: lines become list arrays, are
flattened with the number of their text, get their place in it, and are
filtered by part and joined again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Bytes of text that are cut up at once, unless one text is longer.
BLOCK = 1 << 23


def _blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``BLOCK`` bytes of text each."""
    ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + BLOCK, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def _parts(texts: pa.Array, draws: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, list[pa.Array]]:
    """Number of lines of each text, and its prefix, middle and suffix."""
    lines = pc.split_pattern(texts, "\n")
    sizes = pc.list_value_length(lines).to_numpy()
    parent = pc.list_parent_indices(lines).to_numpy()
    flat = pc.list_flatten(lines)
    place = np.arange(len(flat)) - (np.cumsum(sizes) - sizes)[parent]
    last = place == sizes[parent] - 1
    # A text that ends with a line break, or is empty, has nothing behind its last break.
    count = sizes - (pc.binary_length(flat).to_numpy()[last] == 0)
    units = pc.binary_join_element_wise(flat, pc.if_else(pa.array(last), "", "\n"), "")
    cuts = [draw % (count + 1) for draw in draws]
    role = (place >= np.minimum(*cuts)[parent]).astype(np.int8) + (place >= np.maximum(*cuts)[parent])
    parts = []
    for number in range(3):
        chosen = role == number
        ends = np.cumsum(np.bincount(parent[chosen], minlength=len(texts)))
        kept = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), units.filter(pa.array(chosen)))
        parts.append(pc.binary_join(kept, ""))
    return count, parts


def _rearranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in _blocks(batch):
            texts = block["text"]
            count, (prefix, middle, suffix) = _parts(texts, (block["draw_1"].to_numpy(), block["draw_2"].to_numpy()))
            plain = pc.or_(pc.invert(block["chosen"]), pc.equal(texts, ""))
            for marker in (PREFIX, SUFFIX, MIDDLE):
                plain = pc.or_(plain, pc.match_substring(texts, marker))
            spm = block["suffix_first"]
            moved = pc.binary_join_element_wise(
                pc.if_else(spm, SUFFIX, PREFIX), pc.if_else(spm, suffix, prefix),
                pc.if_else(spm, PREFIX, SUFFIX), pc.if_else(spm, prefix, suffix), MIDDLE, middle, "")
            none = pa.scalar(None, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [block["id"], pa.array(count, pa.int64()),
                 pc.if_else(plain, "plain", pc.if_else(spm, "spm", "psm")), pc.if_else(plain, texts, moved),
                 pc.if_else(plain, none, pc.utf8_length(prefix).cast(pa.int64())),
                 pc.if_else(plain, none, pc.utf8_length(middle).cast(pa.int64()))],
                ["id", "n_lines", "form", "output", "prefix_chars", "middle_chars"])


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 7,
                   percent: int = 100, suffix_first_percent: int = 50) -> DataFrame:
    """``(id_col, n_lines, form, output, prefix_chars, middle_chars)`` for every row of ``docs``.

    Two line ends, drawn from the SHA-256 of ``seed`` and the id, bound the
    middle; any part may be empty.  ``form`` says how ``output`` is arranged:

    * ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle;
    * ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle, in
      ``suffix_first_percent`` of 100 rearranged texts;
    * ``plain``: the text as it is, if it is empty, holds a marker, or isn't
      among the ``percent`` of 100 texts to rearrange.

    A null text is empty, and a null id draws like an empty one.  Rows with
    one id are cut by the same draws.  Other columns are dropped.  Only line
    feeds end lines.  ``prefix_chars`` and ``middle_chars`` count code points
    and are null for plain texts.  ``restored`` turns the output back.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)

    def draw(number: int) -> Column:
        return F.conv(F.substring("digest", 8 * number + 1, 8), 16, 10).cast("long")

    kind = dict(docs.dtypes)[id_col]
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       digest.alias("digest"))
    return (rows.select("id", "text", draw(0).alias("draw_1"), draw(1).alias("draw_2"),
                        (draw(2) % 100 < percent).alias("chosen"),
                        (draw(3) % 100 < suffix_first_percent).alias("suffix_first"))
            .mapInArrow(_rearranged, f"id {kind}, n_lines long, form string, output string, "
                                     "prefix_chars long, middle_chars long")
            .withColumnRenamed("id", id_col))


def restored(output: Column | str = "output", form: Column | str = "form") -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)))
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
