"""Repeats or drops documents so that sources reach their target weights.

A source's target divided by its size says how often each of its documents is
taken on average.  The few documents that hold a twentieth or more of their source are
rounded first, one after the other, and the others' rate is set from what then is
left.  The whole part of the rate is taken as it is.  The fraction left is
rounded by the pivotal method: two documents meet, and one hands its fraction
to the other at random until one of them holds 0 or 1.  Documents meet from
long to short, so the words taken hardly depend on chance.  Blocks of documents
are rounded side by side; the one open fraction of each block goes up a
reduction tree.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F

from quire.llm.joins import counted
from quire.llm.ranking import stratum, with_rank

BLOCK = 256
TOP = 3
#: A document is rounded on its own if it holds one of this many parts of its source, so these are at most as many.
PARTS = 20
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), top: float = TOP) -> DataFrame:
    """``(source_key, source_size, target)`` for each source of ``(source_key, source, size)`` rows.

    Sources in code-point order, null last, take the weights in turn and share
    the total size.  No target passes ``top`` times its source's size; what is
    over is shared again by weight.  There is one row per source here.
    """
    each = F.array(*map(F.lit, map(float, weights)))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    sources = (sizes.groupBy("source_key", "source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.get(each, (place - 1) % len(weights)))
               .withColumn("most", F.lit(float(top)) * F.col("source_size")))
    # The level rises until the sources that are full first reach their most.
    rising = Window.orderBy(F.col("most") / F.col("weight"), "source_key")
    before = F.sum("most").over(rising.rowsBetween(Window.unboundedPreceding, -1))
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(before, F.lit(0.0))
    level = left / F.sum("weight").over(rising.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    sources = (sources.withColumn("level", level).withColumn("order", F.row_number().over(rising))
               .withColumn("full", F.col("most") <= F.col("level") * F.col("weight")))
    common = F.min(F.when(~F.col("full"), F.struct("order", "level"))).over(Window.partitionBy())["level"]
    return sources.select("source_key", "source_size", F.when(F.col("full"), F.col("most")).otherwise(
        F.col("weight") * common).alias("target"))


# Folds a block: ``held`` meets ``next``, and one of them is settled at 0 or 1.
_ROUND = """
    aggregate(slice(open, 2, size(open)),
      named_struct('item', open[0].item, 'p', open[0].p,
                   'done', cast(array() as array<struct<item: bigint, extra: int>>)),
      (held, next) -> CASE
        WHEN held.p + next.p < 1 AND next.draw * (held.p + next.p) < held.p THEN named_struct(
          'item', held.item, 'p', held.p + next.p,
          'done', concat(held.done, array(named_struct('item', next.item, 'extra', 0))))
        WHEN held.p + next.p < 1 THEN named_struct(
          'item', next.item, 'p', held.p + next.p,
          'done', concat(held.done, array(named_struct('item', held.item, 'extra', 0))))
        WHEN next.draw * (2 - held.p - next.p) < 1 - next.p THEN named_struct(
          'item', next.item, 'p', held.p + next.p - 1,
          'done', concat(held.done, array(named_struct('item', held.item, 'extra', 1))))
        ELSE named_struct(
          'item', held.item, 'p', held.p + next.p - 1,
          'done', concat(held.done, array(named_struct('item', next.item, 'extra', 1))))
      END)"""


# Rounds a source's longest documents in turn, each by the rate that is left.  A document isn't taken so
# often that the target is passed, nor so rarely that the rest can't reach it, unless it must be one of them.
_LONGEST = f"""
    aggregate(longest,
      named_struct('left', target, 'size', source_size, 'done', cast(array() as array<struct<item: bigint, copies: bigint>>)),
      (state, next) -> transform(array(named_struct(
          'most', floor(state.left / next.size),
          'least', ceil((state.left - {TOP} * (state.size - next.size)) / next.size),
          'drawn', floor(state.left / state.size + next.draw))), bound ->
        transform(array(least({TOP}, greatest(0, CASE
            WHEN bound.least <= bound.most THEN least(bound.most, greatest(bound.least, bound.drawn))
            WHEN bound.least * next.size - state.left < state.left - bound.most * next.size - {TOP} * (state.size - next.size)
              THEN bound.least
            ELSE bound.most END))), copies -> named_struct(
          'left', greatest(0D, state.left - copies * next.size), 'size', state.size - next.size,
          'done', concat(state.done, array(named_struct('item', next.item, 'copies', copies))))))[0][0])"""


def _longest_rounded(sized: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """``sources`` with ``done``, the copies of their longest documents, and the ``rate`` of the others."""
    by_length = Window.partitionBy("source_key").orderBy(F.desc("size"), "id", "item")
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "source_key", "id", "place"), 11) / 2.0**53
    # Spark cuts each task's rows to that number before it shuffles them.
    first = (sized.withColumn("place", F.row_number().over(by_length)).where(F.col("place") <= PARTS)
             .join(sources, "source_key").where((F.col("size") > 0) & (F.col("size") * PARTS >= F.col("source_size")))
             .groupBy("source_key").agg(F.array_sort(F.collect_list(F.struct("place", "item", "size", draw.alias("draw")))).alias("longest")))
    none = "cast(array() as array<struct<place: int, item: bigint, size: bigint, draw: double>>)"
    plans = (sources.join(first, "source_key", "left").withColumn("longest", F.coalesce("longest", F.expr(none)))
             .withColumn("plan", F.expr(_LONGEST)))
    rate = F.when(F.col("plan.size") > 0, F.least(F.lit(float(TOP)), F.col("plan.left") / F.col("plan.size"))).otherwise(0.0)
    return plans.select("source_key", "source_size", "target", "plan.done", rate.alias("rate")).checkpoint()


def _rounded(rows: DataFrame, seed: int) -> DataFrame:
    """``(source_key, item, extra)``: 0 or 1 for the fraction ``p`` of each ``(source_key, turn, item, p)``."""
    settled, level = [], 0
    while True:
        draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(level), "source_key", "item"), 11) / 2.0**53
        blocks = (rows.groupBy("source_key", F.expr(f"turn div {BLOCK}").alias("block"))
                  .agg(F.array_sort(F.collect_list(F.struct("turn", "item", "p", draw.alias("draw")))).alias("open"))
                  .select("source_key", "block", F.expr(_ROUND).alias("held")).checkpoint())
        settled.append(blocks.select("source_key", F.inline("held.done")))
        rows = blocks.select("source_key", F.col("block").alias("turn"), "held.item", "held.p")
        level += 1
        if not blocks.agg(F.max("block")).first()[0]:
            break
    last = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(level), "source_key", "item"), 11) / 2.0**53
    settled.append(rows.select("source_key", "item", (last < F.col("p")).cast("int").alias("extra")))
    return reduce(DataFrame.union, settled)


def mixed_copies(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), id_col: str = "doc_id",
                 text_col: str = "text", source_col: str = "source", seed: int = 0) -> DataFrame:
    """``(id_col, size, source_size, target, copies)`` for every row of ``docs``.

    ``size`` counts the words of the text; a null text has none.  ``copies``
    says how often the mix takes the document: 0 to 3 times, and always the
    same for the same rows and seed.  A null source is a source of its own.
    Repeated rows are drawn one by one; other columns are ignored.
    """
    words = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                        stratum(source_col).alias("source_key"), words.alias("size"),
                        F.monotonically_increasing_id().alias("item")).checkpoint()
    sources = _longest_rounded(sized, source_targets(sized, weights), seed)
    done = counted(sources.select("source_size", "target", F.inline("done")))
    first = sized.join(done, "item").select("id", "size", "source_size", "target", "copies")
    others = sized.join(done, "item", "left_anti")
    rate = F.col("rate")
    # From long to short, so the last fraction open lies on a short document.
    by_size = F.pmod(F.xxhash64("id"), F.lit(64)) - F.floor(F.log2(F.col("size") + 1) * 4) * 64
    rows = (with_rank(others.withColumn("shorter", -F.col("size")), "source_key", by_size, "shorter", "id",
                      about=sources.drop("done"))
            .withColumn("whole", F.floor(rate)).withColumn("p", rate - F.floor(rate)).checkpoint())
    extra = _rounded(rows.select("source_key", F.col("rank").alias("turn"), F.col("rank").alias("item"), "p"), seed)
    rest = rows.join(extra.withColumnRenamed("item", "rank"), ["source_key", "rank"]).select(
        "id", "size", "source_size", "target", (F.col("whole") + F.col("extra")).alias("copies"))
    return first.union(rest).withColumnRenamed("id", id_col)


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source", seed: int = 0) -> DataFrame:
    """The mixed table: each row of ``docs`` as often as ``mixed_copies`` takes it.

    Rows with one id are taken equally often: as often as the one drawn most.
    """
    copies = (mixed_copies(docs, weights, id_col, text_col, source_col, seed)
              .groupBy(F.col(id_col).alias("mixed id")).agg(F.max("copies").alias("mixed copies"))
              .where(F.col("mixed copies") > 0))
    return (docs.join(copies, docs[id_col].eqNullSafe(copies["mixed id"]))
            .withColumn("mixed copies", F.explode(F.expr("sequence(1, `mixed copies`)")))
            .select(docs.columns))
