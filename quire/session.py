"""Session settings and shared work folders.

Every job in this library runs on the caller's ``SparkSession``.  Two things
are required of it:

* the session time zone is UTC, because every calendar part the reports use
  (UTC year, month, day, week) is taken in UTC;
* jobs that write tables, checkpoints or models need a folder that every
  executor can reach.  That folder is the one the cluster names in
  ``spark.checkpoint.dir``.  In local mode, when nothing is set, a fresh
  temporary folder is used instead (as in tests).
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"

# Settings a production session should carry; ``build_session`` applies them.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": UTC,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def cluster_conf(total_executor_cores: int, partition_mb: int = 256) -> dict[str, str]:
    """Settings sized for a large cluster reading very large tables.

    Input splits and post-shuffle partitions aim at ``partition_mb`` each, so
    a task's working set fits in executor memory whatever the table size.
    The initial shuffle partition count is four waves of the cluster's cores;
    adaptive execution coalesces it down for small stages and splits skewed
    partitions of joins.
    """
    size = f"{partition_mb}m"
    return {
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.shuffle.partitions": str(4 * total_executor_cores),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": size,
        # A side this small goes to every executor; sizes are measured at run time.
        "spark.sql.autoBroadcastJoinThreshold": "64m",
    }


def build_session(master: str | None = None, app_name: str = "quire",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Make calendar functions (year, month, ...) work in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide scratch folder named by ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode, a new temporary
    folder is created and made the context's checkpoint folder.  On a cluster an
    absent setting is an error: a machine-local folder would not be visible
    to the executors.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        if not spark.sparkContext.getCheckpointDir():
            # Named only in the session settings: make DataFrame.checkpoint() use it.
            spark.sparkContext.setCheckpointDir(path)
        return path.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a folder shared by all executors")
    # The setting itself cannot change once the context runs; the context's
    # checkpoint folder can, and is what later calls find.
    path = tempfile.mkdtemp(prefix="quire-")
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run."""
    return f"{shared_dir(spark)}/{purpose}/{uuid.uuid4().hex}"


def stable_dir(spark: SparkSession, purpose: str, key: str) -> str:
    """A folder under the shared folder that is the same for the same key.

    Used where one job reads what another wrote, such as a saved model.
    """
    name = hashlib.sha256(key.rstrip("/").encode()).hexdigest()
    return f"{shared_dir(spark)}/{purpose}/{name}"
