"""Read Parquet deliveries as a stream, and replay a static table as such a stream."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tillhouse.session import PARQUET_CODEC, create_scratch_folder
from tillhouse.sources.folders import Folder

_BYTES_PER_BATCH = 256 * 2**30


def read_deliveries(
    input_dir: Folder, schema: StructType, bytes_per_batch: int = _BYTES_PER_BATCH
) -> DataFrame:
    """Stream from a directory in which each delivery is a subdirectory of Parquet files."""
    reader = input_dir.spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return reader.option("recursiveFileLookup", True).parquet(input_dir.path)


class ReplayFeed:
    """Splits a static table into numbered deliveries and feeds them to ``stream`` one at a time."""

    def __init__(self, rows: DataFrame, delivery: Column) -> None:
        scratch_dir = create_scratch_folder(rows.sparkSession, "feed")
        self._waiting = scratch_dir / "waiting"
        self._inbox = scratch_dir / "inbox"
        writer = rows.withColumn("delivery", delivery).write.partitionBy("delivery")
        writer.parquet(self._waiting.path, compression=PARQUET_CODEC)
        self._inbox.make()
        self.stream = read_deliveries(self._inbox, rows.schema)

    @classmethod
    def in_order_of(
        cls, rows: DataFrame, order_col: Column, num_deliveries: int = 3
    ) -> ReplayFeed:
        """Split rows into similarly sized deliveries by the numeric ``order_col``. Nulls go in the first delivery."""
        quantiles = [i / num_deliveries for i in range(1, num_deliveries + 1)]
        upper_bounds = (
            rows.agg(percentile_approx(order_col, quantiles, 100)).first()[0] or []
        )
        return cls(
            rows,
            sum(
                (
                    when(order_col > bound, 1).otherwise(0)
                    for bound in upper_bounds[:-1]
                ),
                lit(1),
            ),
        )

    def deliver_next(self) -> bool:
        """Move the next delivery into the stream's input directory. Return False if none remain."""
        pending_names = [
            name for name in self._waiting.names() if name.startswith("delivery=")
        ]
        if not pending_names:
            return False
        next_name = min(pending_names, key=lambda name: int(name.partition("=")[2]))
        (self._waiting / next_name).move_to(self._inbox / next_name)
        return True


def replay(build_writer: Callable[[], DataStreamWriter], *feeds: ReplayFeed) -> None:
    """Run a streaming job over all deliveries. It stops after each one and resumes from its checkpoint."""
    while sum(feed.deliver_next() for feed in feeds):
        build_writer().trigger(availableNow=True).start().awaitTermination()
