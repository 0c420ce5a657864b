"""SparkSession builders and shared helpers for materialization, caching and concurrent actions."""

from __future__ import annotations

import sys
import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.folders import Folder, TemporaryFolder

Result = TypeVar("Result")

# Most stored data is hexadecimal ids, which Snappy does not compress and Zstandard halves in size.
PARQUET_CODEC = "zstd"

_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # AQE chooses broadcast joins from runtime sizes and splits partitions skewed by hot join keys or dates.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use a shuffled hash join when the lookup side's partitions are this small, to avoid sorting the large side.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Let a task hold a sketch of a few kilobytes per store and day without falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192",
    # Jobs repeat the same plans across many tables and batches, so keep plan construction and codegen cheap.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_LOCAL_JVM_OPTIONS = "-XX:+UseParallelGC -Xms2g -Xmn1g -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"
# Without its native library, Hadoop spawns a process for every local file it creates; vfork keeps that cheap.
_LINUX_JVM_OPTIONS = (
    "-XX:+UseTransparentHugePages -Djdk.lang.Process.launchMechanism=vfork"
)
_LOCAL_SPARK_CONF = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": (
        f"{_LOCAL_JVM_OPTIONS} {_LINUX_JVM_OPTIONS}"
        if sys.platform == "linux"
        else _LOCAL_JVM_OPTIONS
    ),
    "spark.ui.showConsoleProgress": "false",
    # On local disk, skip checksum files and list date partitions on the driver instead of in a Spark job.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}


def build_session(extra_conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session on the master passed to ``spark-submit``."""
    return (
        SparkSession.builder.appName("tillhouse")
        .config(map={**_SPARK_CONF, **(extra_conf or {})})
        .getOrCreate()
    )


def build_local_session(
    cores: int, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session tuned for many short jobs on small data."""
    parallelism_conf = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return build_session(
        {**parallelism_conf, **_LOCAL_SPARK_CONF, **(extra_conf or {})}
    )


def create_scratch_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    """Create a temporary folder that is accessible to all executors and deleted when the application exits."""
    folder = TemporaryFolder(
        Folder(spark, _get_scratch_root(spark)), f"tillhouse-{label}"
    )
    folder.remove_on_exit()
    return folder


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to shared scratch space and read them back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics for an intermediate result that is reused.
    """
    return _write_and_read(rows, create_scratch_folder(rows.sparkSession, label))


class IterativeMaterializer:
    """Materialize each iteration and delete the previous one's files, for loops that need only the latest result."""

    def __init__(self, label: str) -> None:
        self._label = label
        self._last: TemporaryFolder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        folder = create_scratch_folder(rows.sparkSession, self._label)
        materialized_df = _write_and_read(rows, folder)
        if self._last:
            self._last.remove()
        self._last = folder
        return materialized_df


def _write_and_read(rows: DataFrame, folder: Folder) -> DataFrame:
    path = (folder / "rows").path
    rows.write.parquet(path, compression=PARQUET_CODEC)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def materialized(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` for a ``with`` block. Unlike a cache, the result is not invalidated by writes to its source tables."""
    folder = create_scratch_folder(rows.sparkSession, label)
    try:
        yield _write_and_read(rows, folder)
    finally:
        folder.remove()


def run_in_parallel(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently; wait for all to finish, then raise the first failure, if any."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
