"""Continuous loading of landing files into the archive, search and list tables.

Landing files are read as a stream.  Each micro-batch parses its files once,
appends the loaded rows of each collection to that collection's table, writes
one audit row per file and copies failed files to the quarantine table.  All
outputs of batch ``N`` are written once under ``.../batch_id=N``; a replay of
the batch skips outputs that are already complete and readers take one
complete attempt per batch, so every landing row is loaded exactly once across
stops and restarts.  A file delivered again later is a new landing row and loads again.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from quire.session import new_run_dir, use_utc
from quire.sources import landing
from quire.streaming.common import file_stream, read_committed, run_stream, write_batch

LANDING_SCHEMA = StructType([
    StructField("file_name", StringType()), StructField("collection", StringType()),
    StructField("arrived_at", TimestampType()), StructField("body", StringType()),
])

# Output table of each collection under the output folder.
TABLES = {landing.ARCHIVES: "archive", landing.SEARCH: "search_articles",
          landing.BOOKS: "book_lists"}


def _process(out_dir: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = landing.parse_landing(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for collection, table in TABLES.items():
                rows = landing.rows_for(parsed, collection)
                write_batch(rows, f"{out_dir}/{table}", batch_id, ("pub_year",))
            write_batch(landing.audit_rows(parsed), f"{out_dir}/audit", batch_id)
            write_batch(landing.failed_files(parsed), f"{out_dir}/quarantine", batch_id)
        finally:
            parsed.unpersist()
    return handle


def start_landing_ingest(spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str,
                         available_now: bool = True, poll_seconds: int | None = None,
                         max_files_per_trigger: int | None = None):
    """Start loading landing files from ``source`` into tables under ``out_dir``."""
    use_utc(spark)
    stream = file_stream(spark, source, LANDING_SCHEMA, max_files_per_trigger)
    writer = (stream.writeStream.foreachBatch(_process(out_dir))
              .option("checkpointLocation", checkpoint_dir))
    return run_stream(writer, available_now, poll_seconds)


def start_folder_ingest(spark: SparkSession, folder: str, collection: str, out_dir: str,
                        checkpoint_dir: str, ext: str = "json", available_now: bool = True,
                        poll_seconds: int | None = None,
                        max_files_per_trigger: int | None = None):
    """Load raw JSON files of one collection as they arrive in ``folder``.

    Each file is read whole; its landing row is named ``<collection>/<file>``
    and dated by the file's modification time, then loaded as above.
    """
    use_utc(spark)
    reader = spark.readStream.option("pathGlobFilter", f"*.{ext}")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.text(folder, wholetext=True)
    rows = landing.as_landing_rows(files, collection)
    writer = (rows.writeStream.foreachBatch(_process(out_dir))
              .option("checkpointLocation", checkpoint_dir))
    return run_stream(writer, available_now, poll_seconds)


def read_output(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """A table written by the ingest stream, without its bookkeeping columns."""
    parsed = landing.parse_landing(spark.createDataFrame([], LANDING_SCHEMA))
    shapes = {name: landing.rows_for(parsed, collection) for collection, name in TABLES.items()}
    shapes |= {"audit": landing.audit_rows(parsed), "quarantine": landing.failed_files(parsed)}
    schema = shapes[table].schema
    rows = read_committed(spark, f"{out_dir}/{table}", schema)
    return spark.createDataFrame([], schema) if rows is None else rows.select(schema.names)


def stream_landing_ingest(spark, base_dir, out_dir: str | None = None,
                          checkpoint_dir: str | None = None) -> DataFrame:
    """Run the ingest stream once over the stored landing files; return the audit."""
    run = new_run_dir(spark, "landing_stream")
    out_dir = out_dir or f"{run}/tables"
    checkpoint_dir = checkpoint_dir or f"{run}/checkpoint"
    start_landing_ingest(spark, f"{base_dir.rstrip('/')}/landing_files.parquet", out_dir,
                         checkpoint_dir)
    return read_output(spark, out_dir, "audit").select(*landing.AUDIT_COLUMNS)
