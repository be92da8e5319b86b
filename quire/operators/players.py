"""Operators over a season's player lines (one line per player and team).

A traded player has one line per team plus a season-total line under the
team code ``TOT``; ``G`` is a generic guard position.  Both are left out of
the comparisons ("clean" lines).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from quire.operators.topk import top_k_per_group

TOTAL_TEAM = "TOT"
GENERIC_GUARD = "G"
ROOKIE_AGE_LIMIT = 24
STATS = ("g", "mp", "pts", "ast", "trb", "stl", "blk")
TEAM_STATS = ("ast", "pts", "trb")
POSITIONS = ("PG", "SG", "SF", "PF", "C")
PLAYER_COLUMNS = ("row_id", "player", "pos", "age", "bref_team_id") + STATS


def clean_players(df: DataFrame) -> DataFrame:
    """Lines that are not season totals nor generic guards; null team or position kept."""
    return df.filter(~F.col("bref_team_id").eqNullSafe(TOTAL_TEAM)
                     & ~F.col("pos").eqNullSafe(GENERIC_GUARD))


def age_cohorts(df: DataFrame, cutoff: int = ROOKIE_AGE_LIMIT) -> DataFrame:
    """Clean lines with ``cohort``: rookie below ``cutoff``, senior from it; null age dropped."""
    cohort = (F.when(F.col("age") < cutoff, F.lit("rookie"))
              .when(F.col("age") >= cutoff, F.lit("senior")))
    return clean_players(df).withColumn("cohort", cohort).filter(F.col("cohort").isNotNull())


def cohort_roster(df: DataFrame) -> DataFrame:
    """Distinct player names of each cohort."""
    return age_cohorts(df).select("cohort", "player").distinct()


def compare_players(df: DataFrame, stats: Sequence[str] = STATS) -> DataFrame:
    """Each (cohort, player)'s first line (least row_id) as stat/value pairs."""
    first = (age_cohorts(df).groupBy("cohort", "player")
             .agg(F.min(F.struct("row_id", *stats)).alias("f"))
             .select("cohort", "player", "f.*"))
    pairs = first.unpivot(["cohort", "player", "row_id"], list(stats), "stat", "value")
    return pairs.select("cohort", "player", "stat", F.col("value").cast("int"), "row_id")


def top_teams(df: DataFrame, k: int = 5, stats: Sequence[str] = TEAM_STATS,
              positions: Sequence[str] = POSITIONS) -> DataFrame:
    """For each stat and position, the ``k`` teams with the highest totals."""
    lines = clean_players(df).filter(F.col("pos").isin(list(positions)))
    long = lines.unpivot(["pos", "bref_team_id"], list(stats), "stat", "value")
    totals = (long.groupBy("stat", "pos", "bref_team_id")
              .agg(F.coalesce(F.sum("value"), F.lit(0)).cast("bigint").alias("total")))
    ranked = top_k_per_group(totals, ["stat", "pos"], k,
                             [F.desc("total"), F.asc("bref_team_id")])
    return ranked.select("stat", "pos", F.col("position").cast("int"), "bref_team_id", "total")


def player_per_game(df: DataFrame) -> DataFrame:
    """Per-game averages of every clean line (null when games are null or 0)."""
    per_game = [F.try_divide(F.col(s).cast("double"), F.col("g")).alias(f"{s}_pg")
                for s in STATS if s != "g"]
    return clean_players(df).select("row_id", "player", "bref_team_id", *per_game)


def team_position_totals(df: DataFrame) -> DataFrame:
    """Line count and statistic sums by team and position over clean lines."""
    sums = [F.coalesce(F.sum(s), F.lit(0)).cast("bigint").alias(s) for s in STATS]
    return clean_players(df).groupBy("bref_team_id", "pos").agg(
        F.count(F.lit(1)).alias("lines"), *sums)


def traded_players(df: DataFrame) -> DataFrame:
    """Names with a season-total line or lines for two or more teams."""
    team = F.col("bref_team_id")
    per_name = df.groupBy("player").agg(
        F.count_distinct(F.when(team != TOTAL_TEAM, team)).alias("n_teams"),
        F.coalesce(F.max(team == TOTAL_TEAM), F.lit(False)).alias("has_total"))
    return per_name.filter(F.col("has_total") | (F.col("n_teams") >= 2))
