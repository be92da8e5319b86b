"""Player comparison and team ranking jobs over a season's player lines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quire.operators import players as ops
from quire.sources.tables import read_players_csv, read_table


def _players(spark, base_dir) -> DataFrame:
    return read_table(spark, base_dir, "players")


def clean_players(spark, base_dir) -> DataFrame:
    """Player lines without season totals and generic guards."""
    return ops.clean_players(_players(spark, base_dir))


def age_cohorts(spark, base_dir) -> DataFrame:
    """Clean lines split into rookies (under 24) and seniors."""
    return ops.age_cohorts(_players(spark, base_dir))


def cohort_roster(spark, base_dir) -> DataFrame:
    """Distinct player names of each cohort."""
    return ops.cohort_roster(_players(spark, base_dir))


def compare_players(spark, base_dir) -> DataFrame:
    """Each player's first line per cohort as stat/value pairs."""
    return ops.compare_players(_players(spark, base_dir))


def top_teams(spark, base_dir, k: int = 5) -> DataFrame:
    """Five best teams per statistic and position."""
    return ops.top_teams(_players(spark, base_dir), k)


def player_per_game(spark, base_dir) -> DataFrame:
    """Per-game averages of every clean line."""
    return ops.player_per_game(_players(spark, base_dir))


def team_position_totals(spark, base_dir) -> DataFrame:
    """Statistics summed by team and position."""
    return ops.team_position_totals(_players(spark, base_dir))


def traded_players(spark, base_dir) -> DataFrame:
    """Names with a season-total line or several teams."""
    return ops.traded_players(_players(spark, base_dir))


def load_season_file(spark, path: str) -> DataFrame:
    """Player lines of a season's CSV file, numbered by their place in it."""
    return read_players_csv(spark, path).withColumnRenamed("row_id", "line_no")
