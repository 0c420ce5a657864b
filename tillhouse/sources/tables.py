"""Tables stored as plain Parquet directories with a declared schema, in a single partition or partitioned by day.

Any tool that reads Hive-style Parquet can read them. Each table expects one writer at a time.
"""

from __future__ import annotations

import copy
import secrets
from collections.abc import Collection, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id
from pyspark.sql.types import StructType

from tillhouse.functions.dates import day_of
from tillhouse.operators.days import get_distinct_days
from tillhouse.operators.layout import DayPartitioner
from tillhouse.schemas import DATE, columns, conform, create_empty_df
from tillhouse.session import PARQUET_CODEC, run_in_parallel
from tillhouse.sources.folders import Folder

Days = Collection[date | None]

DRAFT_DIR = "_draft"

_SCHEMA_FILE = "_schema.json"
_COMPLETE_MARKER = "_COMPLETE"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_CURRENT = "current"
# Skip repartitioning if a write stays within this limit: a base file count per day, plus one extra file per N rows.
_FILES_PER_DAY, _ROWS_PER_FURTHER_FILE = 2, 25_000
# The size-based equivalent, used when row counts are not available.
_BYTES_PER_EXTRA_FILE = 1 << 20


class Table:
    """A table that is overwritten in full. Before the first write, reads return an empty DataFrame with its schema.

    Spark clears an unpartitioned directory before overwriting it, but swaps a partition only once the new one is complete.
    Rows are therefore stored in a single partition, ``edition=current``, so a failed write leaves them intact.
    """

    partition = "edition"
    rows_per_file = 0
    compression = PARQUET_CODEC

    def __init__(self, folder: Folder, schema: StructType) -> None:
        self.spark = folder.spark
        self.folder = folder
        self.schema = schema

    @property
    def location(self) -> Folder:
        """The directory that external readers should use."""
        return self.folder / f"{self.partition}={_CURRENT}"

    def at(self, folder: Folder) -> Table:
        """Return a table of the same type and layout that points to ``folder``."""
        table_copy = copy.copy(self)
        table_copy.folder = folder
        return table_copy

    def create(self) -> None:
        """Create the table if it does not exist, with a schema file for readers that find no data files."""
        if not self.folder.exists():
            self.folder.write_file(_SCHEMA_FILE, self.schema.json())

    def partitions(self, days: Days | None = None) -> list[Folder]:
        """List the existing partition directories that can contain rows for ``days`` (default: all days)."""
        return [self.location] if self.location.exists() else []

    def read(self, days: Days | None = None) -> DataFrame:
        """Read ``partitions(days)`` without listing the files in other partitions."""
        return self._load(days).select(*self.schema.names)

    def append(self, df: DataFrame, grouped: bool = False) -> None:
        """Append ``df``. Set ``grouped`` to skip the shuffle if it is already partitioned for writing."""
        self._writer(self.arranged(df, grouped)).mode("append").save(self.folder.path)

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append the rows whose ``keys`` are not already in the table. Idempotent for non-null keys."""
        self.append(df.join(self.read().select(*keys), list(keys), "left_anti"))

    def replace(
        self, df: DataFrame, days: Days | None = None, grouped: bool = False
    ) -> None:
        """Overwrite ``partitions(days)`` with ``df``, leaving other files untouched.

        Nothing changes until the whole job succeeds. Spark's dynamic partition overwrite skips partitions that
        receive no rows, so these are detected by their remaining old files and truncated afterwards.
        Use the ``rewrites`` module instead if ``df`` is read from this table.
        """
        old_files = [(folder, folder.any_child()) for folder in self.partitions(days)]
        self._overwrite(self.folder, self.arranged(df, grouped), "dynamic")
        stale_partitions = [
            folder for folder, old_file in old_files if old_file and old_file.exists()
        ]
        run_in_parallel(
            self.spark, [partial(self.empty, folder) for folder in stale_partitions]
        )

    def start_over(self, df: DataFrame, grouped: bool = False) -> None:
        """Fully overwrite a job's own intermediate table. Unlike ``replace``, a failure loses the existing data."""
        self._overwrite(self.folder, self.arranged(df, grouped), "static")

    def empty(self, partition: Folder) -> None:
        """Truncate one of the table's ``partitions``."""
        self._overwrite(
            partition,
            self.spark.sql(f"SELECT 0 AS nothing, 0 AS {self.partition} LIMIT 0"),
            "static",
        )

    def is_complete(self) -> bool:
        """Return whether ``write_once`` has completed."""
        return (self.folder / _COMPLETE_MARKER).exists()

    def write_once(self, df: DataFrame) -> None:
        """Write ``df`` unless an earlier call completed. Any output from a failed call is overwritten."""
        if not self.is_complete():
            self.replace(df)
            self.folder.write_file(_COMPLETE_MARKER)

    def conform(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table's schema."""
        return conform(df, self.schema)

    def arranged(self, df: DataFrame, grouped: bool = False) -> DataFrame:
        """Prepare ``df`` for writing by conforming it and adding the partition column."""
        return self.conform(df).withColumn(self.partition, lit(_CURRENT))

    def _load(self, days: Days | None) -> DataFrame:
        folders = (
            [self.location]
            if days is None and self.location.exists()
            else self.partitions(days)
        )
        if not folders:
            return create_empty_df(self.spark, self.schema)
        return (
            self._reader()
            .option("basePath", self.location.path)
            .load([folder.path for folder in folders])
        )

    def _overwrite(self, folder: Folder, df: DataFrame, mode: str) -> None:
        self._writer(df).mode("overwrite").option("partitionOverwriteMode", mode).save(
            folder.path
        )

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("parquet").schema(self.schema)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        options = {
            # By default all jobs stage their files as attempt 0, so an append would also commit
            # files left behind by a killed job.
            "mapreduce.job.application.attempt.id": secrets.randbits(31),
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
            "maxRecordsPerFile": self.rows_per_file,
            "compression": self.compression,
        }
        return df.write.format("parquet").partitionBy(self.partition).options(**options)


class DayPartitionedTable(Table):
    """A table with one partition per day. Rows with a null date go to the default partition, addressed as ``None``.

    ``partition`` names the partition column. If ``schema`` lacks it, it is derived from the timestamp column ``moment``.
    Set ``small_days`` only if each day always fits in one file, as in a table with one row per store.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        partition: str = "created_date",
        moment: str = "created_at",
        small_days: bool = False,
    ) -> None:
        self.partition = partition
        self._moment = None if partition in schema.names else moment
        self._small_days = small_days
        super().__init__(
            folder, columns(schema, **{partition: DATE}) if self._moment else schema
        )

    @property
    def location(self) -> Folder:
        return self.folder

    @property
    def day_source(self) -> str:
        """The column that determines a row's partition date."""
        return self._moment or self.partition

    def day_folder(self, day: date | None) -> Folder:
        return self.folder / f"{self.partition}={day or _NULL_PARTITION}"

    def stored_days(self, candidate_days: Days | None = None) -> list[date | None]:
        """List the days that have a partition directory, without reading any data."""
        prefix = f"{self.partition}="
        partition_values = [
            name.removeprefix(prefix)
            for name in self.folder.names()
            if name.startswith(prefix)
        ]
        days = [
            None if value == _NULL_PARTITION else date.fromisoformat(value)
            for value in partition_values
        ]
        requested_days = set(days if candidate_days is None else candidate_days)
        return [day for day in days if day in requested_days]

    def partitions(self, days: Days | None = None) -> list[Folder]:
        return [self.day_folder(day) for day in self.stored_days(days)]

    def read_with_places(self, days: Days | None = None) -> DataFrame:
        """Read the stored ``days`` with the ``file_name`` and ``row_index`` metadata columns."""
        return self._load(days).select(
            *self.schema.names, "_metadata.file_name", "_metadata.row_index"
        )

    def is_grouped(self, df: DataFrame, filed_by_day: bool = False) -> bool:
        """Return whether ``df`` would produce few files without repartitioning, as when read from time-ordered files.

        This counts the days in each task, which is far cheaper than a shuffle. Only file-based inputs are rescanned.
        Set ``filed_by_day`` only if ``df`` comes unshuffled from day partitions or files laid out by ``DayPartitioner``.
        The scan is then skipped unless the file listing shows many small files.
        """
        if not (paths := df.inputFiles()):
            return False
        if filed_by_day and _is_within_file_limit(paths, _get_input_bytes(df)):
            return True
        task_days_df = self.conform(df).select(
            self.partition, spark_partition_id().alias("_task")
        )
        file_stats_df = task_days_df.groupBy(*task_days_df.columns).count()
        day_stats = (
            file_stats_df.groupBy(self.partition)
            .agg(count("*").alias("files"), F.sum("count").alias("rows"))
            .collect()
        )
        return (
            sum(
                stats.files - _FILES_PER_DAY - stats.rows / _ROWS_PER_FURTHER_FILE
                for stats in day_stats
            )
            <= 0
        )

    def load(self, df: DataFrame, filed_by_day: bool = False) -> None:
        """Append ``df``, skipping the shuffle if it is already clustered by day; see ``is_grouped``."""
        self.append(df, self.is_grouped(df, filed_by_day))

    def append_new_by_day(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Like ``append_new``, but scan only the days in ``df``. Keys must never move between partitions."""
        days = (
            get_distinct_days(self.conform(df), self.partition)
            if self.stored_days()
            else []
        )
        self.append(df.join(self.read(days).select(*keys), list(keys), "left_anti"))

    def append_distinct(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Like ``append_new_by_day``, but deduplicate. One shuffle drops duplicates and existing keys and clusters by day."""
        df = self.conform(df)
        partitioner = DayPartitioner(df, col(self.partition), keys)
        existing_keys_df = (
            self.read(partitioner.days).select(self.partition, *keys)
            if self.stored_days(partitioner.days)
            else None
        )
        self.append(partitioner.distinct(df, existing_keys_df), grouped=True)

    def conform(self, df: DataFrame) -> DataFrame:
        return super().conform(
            df.withColumn(self.partition, day_of(self._moment)) if self._moment else df
        )

    def arranged(self, df: DataFrame, grouped: bool = False) -> DataFrame:
        """Conform ``df`` and, unless ``grouped``, repartition it so that a write produces few files per day."""
        df = self.conform(df)
        if grouped:
            return df
        if self._small_days:
            return df.repartition(
                self.spark.sparkContext.defaultParallelism, self.partition
            )
        # Rebalancing coalesces a small partition into one file and splits a large one across many tasks.
        return df.hint("rebalance", self.partition)


def _is_within_file_limit(paths: Sequence[str], total_bytes: int) -> bool:
    """Return whether the file count is within the limit, assuming each parent directory holds at least one day."""
    folders = {path.rpartition("/")[0] for path in paths}
    return (
        len(paths)
        <= _FILES_PER_DAY * len(folders) + total_bytes / _BYTES_PER_EXTRA_FILE
    )


def _get_input_bytes(df: DataFrame) -> int:
    """Return the total size of the input files of ``df``, using statistics from Spark's file listing."""
    leaf_nodes = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaf_nodes.apply(i).stats().sizeInBytes()))
        for i in range(leaf_nodes.size())
    )


def discover(folder: Folder) -> Table | None:
    """Return the Parquet table in ``folder`` with its partitioning and schema inferred, or ``None`` if it has no rows."""
    # After an interrupted rewrite, all rows may be in the draft directory.
    partitions = (
        parent / name
        for parent in (folder, folder / DRAFT_DIR)
        for name in parent.names()
        if "=" in name
    )
    sample_partition = next(
        (partition for partition in partitions if partition.any_child()), None
    )
    if not sample_partition:
        return None
    schema = folder.spark.read.parquet(sample_partition.path).schema
    partition_col = sample_partition.name.partition("=")[0]
    if partition_col == Table.partition:
        return Table(folder, schema)
    return DayPartitionedTable(
        folder, columns(schema, **{partition_col: DATE}), partition_col
    )
