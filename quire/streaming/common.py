"""Shared pieces of the streaming jobs.

Each stream reads Parquet files as they appear in a folder and processes
them in ``foreachBatch``.  Exactly-once output comes from two rules:

* the checkpoint records which files each micro-batch covered, so a restart
  resumes after the last committed batch;
* every micro-batch writes each output once, into a new attempt folder under
  a folder named by its batch id.  A batch replayed after a failure skips
  outputs that already have a complete attempt (``_SUCCESS`` present) and
  writes the others; readers take exactly one complete attempt per batch, so
  a partial attempt is never read and nothing is ever overwritten or deleted.

``compact`` folds the batches so far into one snapshot beside them; readers take
the latest snapshot and only the batches after it.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BATCH_DIR = "batch_id"
ATTEMPT_DIR = "attempt"
COMPACTED_DIR = "compacted"


def file_stream(spark: SparkSession, source: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of Parquet files arriving under ``source``.

    ``source`` is a folder of Parquet files, or the path of one Parquet file
    (its folder is watched for files of that name only).
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    folder, name = os.path.split(source.rstrip("/"))
    if name.endswith(".parquet") and _is_file(spark, source):
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def batch_path(table_dir: str, batch_id: int) -> str:
    """The folder holding the attempts of micro-batch ``batch_id`` under ``table_dir``."""
    return f"{table_dir}/{BATCH_DIR}={batch_id}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_attempts(spark: SparkSession, table_dir: str, after: int = -1) -> dict[int, str]:
    """For each batch later than ``after`` with a complete attempt, that attempt's folder.

    When a batch has several complete attempts (identical by construction),
    the first in name order is used, so every reader sees the same one.
    """
    _, root, fs = _fs(spark, table_dir)
    if not fs.exists(root):
        return {}
    chosen = {}
    for batch in fs.listStatus(root):
        name = batch.getPath().getName()
        if not (batch.isDirectory() and name.startswith(f"{BATCH_DIR}=")):
            continue
        batch_id = int(name.split("=", 1)[1])
        attempt = complete_attempt(spark, f"{table_dir}/{name}") if batch_id > after else None
        if attempt:
            chosen[batch_id] = attempt
    return chosen


def latest_attempt(spark: SparkSession, table_dir: str, batch_id: int) -> tuple[int, str | None]:
    """The last batch up to ``batch_id`` with a complete attempt, and its folder; -1 if none."""
    for earlier in range(batch_id, -1, -1):
        attempt = complete_attempt(spark, batch_path(table_dir, earlier))
        if attempt:
            return earlier, attempt
    return -1, None


def complete_attempt(spark: SparkSession, batch_dir: str) -> str | None:
    """The first complete attempt of one batch, if there is any."""
    jvm, path, fs = _fs(spark, batch_dir)
    if not fs.exists(path):
        return None
    complete = sorted(
        a.getPath().getName() for a in fs.listStatus(path)
        if a.isDirectory() and a.getPath().getName().startswith(f"{ATTEMPT_DIR}=")
        and fs.exists(jvm.org.apache.hadoop.fs.Path(a.getPath(), "_SUCCESS")))
    return f"{batch_dir}/{complete[0]}" if complete else None


def committed_batches(spark: SparkSession, table_dir: str) -> list[int]:
    """Batch ids under ``table_dir`` with a complete attempt, in order."""
    return sorted(committed_attempts(spark, table_dir))


def write_batch(df: DataFrame, table_dir: str, batch_id: int,
                partition_by: tuple[str, ...] = ()) -> None:
    """Write one output of micro-batch ``batch_id`` unless it is already complete.

    The write goes to a new attempt folder; an earlier partial attempt stays
    where it is and is ignored by readers.
    """
    if complete_attempt(df.sparkSession, batch_path(table_dir, batch_id)):
        return
    target = f"{batch_path(table_dir, batch_id)}/{ATTEMPT_DIR}={uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)


def run_stream(writer, available_now: bool = True, poll_seconds: int | None = None,
               timeout_seconds: int | None = None):
    """Start a ``DataStreamWriter``: once over what is available, or polling.

    With ``available_now`` the call returns when every file present at start
    has been processed.  Otherwise the query polls every ``poll_seconds`` and
    the started query is returned for the caller to stop.
    """
    if available_now:
        query = writer.trigger(availableNow=True).start()
        try:
            query.awaitTermination(timeout_seconds)
        finally:
            # Release the checkpoint so a later run can resume from it.
            query.stop()
        return query
    return writer.trigger(processingTime=f"{poll_seconds or 15} seconds").start()


def read_committed(spark: SparkSession, table_dir: str, schema: StructType | None = None) -> DataFrame | None:
    """The latest snapshot and one complete attempt of every later batch (None when there is neither).

    The ``batch_id`` column is kept, in a snapshot's rows as its last batch; the
    attempt name is not.  With ``schema``, batches may all be without rows.
    """
    snapshots = committed_attempts(spark, f"{table_dir}/{COMPACTED_DIR}")
    covered = max(snapshots, default=-1)
    later = committed_attempts(spark, table_dir, covered)
    parts = [(f"{table_dir}/{COMPACTED_DIR}", [snapshots[covered]] if snapshots else []),
             (table_dir, list(later.values()))]
    rows = None
    for base, paths in parts:
        if paths:
            reader = spark.read.option("basePath", base)
            part = (reader.schema(schema) if schema else reader).parquet(*paths).drop(ATTEMPT_DIR)
            rows = part if rows is None else rows.unionByName(part)
    return rows


def compact(spark: SparkSession, table_dir: str, partition_by: tuple[str, ...] = (),
            fold: Callable[[DataFrame], DataFrame] | None = None,
            schema: StructType | None = None) -> None:
    """Fold the committed batches of ``table_dir`` into a snapshot, which later reads start from.

    ``fold`` may combine rows, such as partial counts.  The batch folders are
    left in place: no reader needs them any more, and removing them is up to the operator.
    """
    batches = committed_batches(spark, table_dir)
    if not batches:
        raise FileNotFoundError(f"{table_dir} has no committed batch")
    rows = read_committed(spark, table_dir, schema).drop(BATCH_DIR)
    write_batch(fold(rows) if fold else rows, f"{table_dir}/{COMPACTED_DIR}", batches[-1], partition_by)
