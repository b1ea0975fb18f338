"""Spark session helpers.

Reports are plain DataFrame plans and run in any session.  ``build_session``
is a convenience for local runs and tests: UTC wall clock, adaptive query
execution with skew-join splitting, no web UI.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterable

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
#: Whether a union keeps the partitions that its inputs share.  A query that relies on it fails when Spark changes a join
#: below the union while the query runs ("Can't zip RDDs with unequal numbers of partitions").
SHARED_BY_UNION_CONF = "spark.sql.unionOutputPartitioning"
#: How much shuffled data, as compressed, Spark merges for one task.
MERGED_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
MOST_MERGED_BYTES = 16 << 20
#: Into how many parts Spark shuffles data before it merges small ones; unset, it takes the session's shuffle partitions.
FIRST_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
#: Most bytes of source files for each task that rows are dealt to.
INPUT_BYTES_OF_TASK = 16 << 20
#: Keeps the state of streams in files, so that memory does not grow with the keys seen.
STATE_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str = "local[*]", app: str = "perkline",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass", STATE_ON_DISK)
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def keep_tasks_small(spark: SparkSession, source_bytes: int = 0) -> None:
    """Shuffle into a part for every ``INPUT_BYTES_OF_TASK`` of the sources at least, and let Spark merge no more than
    ``MOST_MERGED_BYTES`` of them for one task; more parts or a smaller limit of the session stay.

    The reports sort and window a task's rows several times in a row, which takes many times their compressed size
    as memory.  With a fixed number of parts, or Spark's own limit of 64 MB, tasks grow with the sources until they
    no longer fit.
    """
    parts = -(-source_bytes // INPUT_BYTES_OF_TASK)
    if parts > int(spark.conf.get(FIRST_PARTITIONS_CONF, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(FIRST_PARTITIONS_CONF, str(parts))
    limit = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(MERGED_SIZE_CONF))
    if limit > MOST_MERGED_BYTES:
        spark.conf.set(MERGED_SIZE_CONF, str(MOST_MERGED_BYTES))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and scratch tables.

    On a cluster ``spark.checkpoint.dir`` must point at shared storage.  Only
    when it is unset (a local run or a test) is a fresh local folder taken.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="perkline-ckpt-", dir=os.environ.get("TMPDIR", "/tmp"))
    spark.conf.set(CHECKPOINT_CONF, local)
    spark.sparkContext.setCheckpointDir(local)
    return local


WAREHOUSE_CONF = "perkline.warehouse.dir"


def report_warehouse(spark: SparkSession) -> str:
    """Where stored reports go: ``perkline.warehouse.dir`` if set, else a new
    folder under the checkpoint folder (shared storage on a cluster)."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured
    import uuid
    return f"{checkpoint_dir(spark).rstrip('/')}/warehouse-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists in the file system that Spark would read it from."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def modified_at(spark: SparkSession, path: str) -> int:
    """When a path was last written, in milliseconds; -1 if it does not exist."""
    if not path_exists(spark, path):
        return -1
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).getModificationTime()


def size_of_files(spark: SparkSession, paths: Iterable[str]) -> int:
    """Bytes of the given files together."""
    total = 0
    for path in paths:
        place = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(path))
        total += place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).getLen()
    return total


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names of what lies in a folder; none if it does not exist."""
    if not path_exists(spark, path):
        return []
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return [f.getPath().getName() for f in place.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(place)]


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder.  Only for folders that the caller made itself."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)
