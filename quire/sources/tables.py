"""Reading the stored tables.

Tables are Parquet, one folder or file per table under a base folder.  Every
reader here is lazy: Catalyst prunes the columns and pushes the filters of the
query that uses it down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

TABLE_NAMES = (
    "articles", "landing_files", "book_lists", "prices", "price_quotes",
    "product_pages", "players",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored under ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


# Columns of a season's player file, in file order.
PLAYER_CSV_SCHEMA = ("player STRING, pos STRING, age INT, bref_team_id STRING, g INT, mp INT, "
                     "pts INT, ast INT, trb INT, stl INT, blk INT")


def read_players_csv(spark: SparkSession, path: str, schema: str = PLAYER_CSV_SCHEMA) -> DataFrame:
    """A season's player CSV file (with header) as a player table.

    ``row_id`` is the record's place in the file, from 1.  Columns are found by
    their header names in any order; other columns are ignored, and absent ones
    and values of another type are null.  Empty text stays empty.  Fields may
    hold quotes (doubled) and line breaks, so one task reads the whole file.
    """
    df = (spark.read.option("header", "true").option("multiLine", "true").option("escape", '"')
          .option("maxCharsPerColumn", "-1").csv(path))

    def column(name: str, kind: str) -> Column:
        if name not in df.columns:
            return F.lit(None).cast(kind)
        return F.coalesce(name, F.lit("")) if kind == "STRING" else F.col(name).try_cast(kind)

    columns = [field.split() for field in schema.split(",")]
    # A file that isn't split is one partition, in which these ids have no gaps.
    return df.select((F.monotonically_increasing_id() + 1).alias("row_id"),
                     *[column(name, kind).alias(name) for name, kind in columns])
