"""Removes lines that recur on many sites from all documents but one.

Each line's sites go into a HyperLogLog sketch, so a line costs a few bytes
however often it occurs, and sketches of different tasks merge.  Where the
estimate lies near the threshold, the line's sites are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

LG_SLOTS = 10
#: Estimates within this share of the threshold are counted exactly.
NEAR = 0.15


def _lines(docs: DataFrame, id_col: str, text_col: str, site_col: str) -> DataFrame:
    lines = docs.select(F.col(id_col).alias("id"), F.col(site_col).alias("site"),
                        F.posexplode(F.split(text_col, "\n")).alias("place", "line"))
    return lines.where(F.col("line").rlike(r"[^\x20\x09-\x0D]")).select(
        "id", "site", "place", F.xxhash64(F.btrim("line")).alias("line"))


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """``(line, keeper)`` of the lines on ``min_sites`` or more distinct sites; the keeper is the least id."""
    spread = (lines.groupBy("line")
              .agg(F.min("id").alias("keeper"), F.count("*").alias("times"),
                   F.hll_sketch_agg("site", F.lit(LG_SLOTS)).alias("sketch"))
              .where(F.col("times") >= min_sites)
              .select("line", "keeper", F.hll_sketch_estimate("sketch").alias("sites"))
              .where(F.col("sites") >= min_sites * (1 - NEAR))).checkpoint()
    near = F.col("sites") <= min_sites * (1 + NEAR)
    # Distinct sites first: a line that is everywhere then meets the join only once per site.
    counted = (lines.where("site is not null").select("line", "site").distinct()
               .join(spread.where(near).select("line"), "line", "left_semi")
               .groupBy("line").count().where(F.col("count") >= min_sites))
    return spread.where(~near).select("line", "keeper").union(
        spread.select("line", "keeper").join(counted, "line", "left_semi"))


def remove_widespread_lines(docs: DataFrame, min_sites: int = 4, id_col: str = "doc_id",
                            text_col: str = "text", site_col: str = "source") -> DataFrame:
    """``docs`` without the lines that occur on ``min_sites`` or more distinct sites.

    The default of four also finds passages copied among a few sites, and spares
    most lines that two or three sites have in common by chance.

    A line stays in the document with the least id that holds it, so nothing is
    lost from the whole table.  Spaces around a line don't count, blank lines
    are never removed, and a null site isn't a site.  The columns are those of
    ``docs`` and ``removed_lines``, the number of lines taken out.  A null text
    stays null.  Rows with one id are treated as one document; rows with a null
    id are never changed.
    """
    lines = _lines(docs, id_col, text_col, site_col)
    gone = (lines.join(widespread_lines(lines, min_sites), "line").where("id <> keeper")
            .groupBy(F.col("id").alias("changed id")).agg(F.collect_set("line").alias("gone lines")))
    own = [name for name in docs.columns if name != "removed_lines"]
    lines_of = F.split(text_col, "\n")
    kept = F.filter(lines_of, lambda line: ~F.array_contains("gone lines", F.xxhash64(F.btrim(line))))
    changed = F.col("gone lines").isNotNull()
    joined = docs.select(own).join(gone, F.col(id_col) == F.col("changed id"), "left")
    return joined.withColumn("kept lines", F.when(changed, kept)).select(
        *[F.when(changed, F.array_join("kept lines", "\n")).otherwise(F.col(name)).alias(name)
          if name == text_col else F.col(name) for name in own],
        F.when(changed, F.size(lines_of) - F.size("kept lines")).otherwise(0).alias("removed_lines"))
