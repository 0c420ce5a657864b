"""Idempotent micro-batch sinks: reprocessing a batch after a restart leaves the table unchanged."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.dates import day_of
from tillhouse.operators.layout import DayPartitioner
from tillhouse.plans.sales import filter_not_null
from tillhouse.schemas import DATE, STRING, columns
from tillhouse.session import cached, materialized
from tillhouse.sources.keyed import KeyedTable, merge_by_sum
from tillhouse.sources.tables import DayPartitionedTable
from tillhouse.warehouse import STATE_DIR, Warehouse


def format_batch_name(batch_id: int) -> str:
    return f"batch-{batch_id}"


def build_checkpointed_writer(
    stream: DataFrame, warehouse: Warehouse, job_name: str
) -> DataStreamWriter:
    """Return a stream writer that checkpoints to the warehouse under ``job_name``."""
    return stream.writeStream.option(
        "checkpointLocation", (warehouse.root / "_checkpoints" / job_name).path
    )


def build_foreach_batch_writer(
    stream: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    write_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Return a writer that calls ``write_batch`` with each micro-batch and its ID, caching the batch during the call."""

    def write_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            write_batch(batch_df, batch_id)

    return build_checkpointed_writer(stream, warehouse, job_name).foreachBatch(
        write_cached_batch
    )


class IncrementalSummaryTable(ABC):
    """A day-partitioned summary into which each transaction is merged exactly once.

    Each batch writes only the rows it changes, then records its transaction IDs as processed. If the batch is
    retried after a restart, the table recognises its name and only the unfinished steps run.
    """

    # Join keys for matching batch rows to existing rows. Empty means all of the table's keys.
    scope: Sequence[str] = ()

    def __init__(self, warehouse: Warehouse, table: KeyedTable) -> None:
        self.warehouse = warehouse
        self.table = table
        self._counted = DayPartitionedTable(
            table.folder / STATE_DIR / "counted",
            columns(transaction_id=STRING, date=DATE),
            "date",
        )

    def writer(
        self, transactions: DataFrame, required: Sequence[str], optional: Sequence[str]
    ) -> DataStreamWriter:
        """Return a writer that merges transactions whose ``created_at`` and ``required`` columns are not null."""
        input_df = transactions.select(
            "transaction_id", "created_at", *required, *optional
        )
        input_df = filter_not_null(input_df, "created_at", *required)
        return build_checkpointed_writer(
            input_df, self.warehouse, self.table.folder.name
        ).foreachBatch(self.add)

    @abstractmethod
    def follow(self, transactions: DataFrame) -> DataStreamWriter:
        """Return the stream writer that keeps the table up to date."""

    @abstractmethod
    def parts(self, new_transactions: DataFrame) -> DataFrame:
        """Convert unprocessed transactions into incremental updates that use the table's columns."""

    def combine(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Return one row per key to replace the existing rows matched by ``updates_df``. Sums both inputs by default."""
        return merge_by_sum(*self.table.keys)(existing_df, updates_df)

    def touched_days(self, days: list[date]) -> list[date]:
        """Return the partitions that transactions created on ``days`` can affect."""
        return days

    def merge(self, batch_name: str, updates_df: DataFrame, days: list[date]) -> None:
        with cached(updates_df):
            self.table.merge(
                batch_name, updates_df, self.combine, self.scope, days, unique=True
            )

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch of dated transactions. Duplicates share a date, so only that partition's IDs are checked."""
        dated_df = batch_df.withColumn("date", day_of())
        partitioner = DayPartitioner(dated_df, col("date"), ["transaction_id"])
        if not partitioner.days:
            return
        processed_ids = (
            self._counted.read(partitioner.days)
            if self._counted.stored_days(partitioner.days)
            else None
        )
        with materialized(
            partitioner.distinct(dated_df, processed_ids), "uncounted"
        ) as new_transactions:
            self.merge(
                format_batch_name(batch_id),
                self.parts(new_transactions),
                self.touched_days(partitioner.days),
            )
            self._counted.load(new_transactions, filed_by_day=True)
