"""Staging tables written by the daily ingest, streaming jobs and landing file loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillhouse.schemas import TIMESTAMP_NTZ, STRING, LONG, columns
from tillhouse.sources.folders import Folder
from tillhouse.sources.rewrites import recover_pending_rewrite, rewrite_table
from tillhouse.sources.tables import Days, DayPartitionedTable

LINEAGE_SCHEMA = columns(file_path=STRING, record_id=LONG, staged_at=TIMESTAMP_NTZ)


class StagingTable(DayPartitionedTable):
    """A table with a source table's columns plus lineage columns, which writers leave null when unknown.

    ``file_path`` and ``record_id`` identify a record in a file landed by another system; rows without them came
    from the source. ``staged_at`` is the start time of the logged run that added the row.
    """

    rows_per_file = 1_000_000

    def __init__(self, folder: Folder, schema: StructType) -> None:
        super().__init__(folder, columns(schema, LINEAGE_SCHEMA))

    def content(self, days: Days | None = None) -> DataFrame:
        """Read the rows without their lineage columns."""
        return self.read(days).drop(*LINEAGE_SCHEMA.names)

    def from_source(self, days: Days | None = None) -> DataFrame:
        return (
            self.read(days)
            .filter("file_path IS NULL")
            .drop(*LINEAGE_SCHEMA.names, self.partition)
        )

    def append_records(self, records_df: DataFrame) -> None:
        """Append the parsed landing records that are not already staged."""
        self.append_new_by_day(records_df, ["file_path", "record_id"])

    def replace(
        self, df: DataFrame, days: Days | None = None, grouped: bool = False
    ) -> None:
        """Replace only rows that came from the source, because a rerun cannot restore rows from landing files."""
        recover_pending_rewrite(self)
        if (
            self.stored_days(days)
            and not (
                landed_df := self.read(days).filter("file_path IS NOT NULL")
            ).isEmpty()
        ):
            rewrite_table(self, self.conform(df).union(landed_df), days, grouped)
        else:
            super().replace(df, days, grouped)

    def conform(self, df: DataFrame) -> DataFrame:
        missing_lineage_exprs = (
            f"NULL AS {name}" for name in LINEAGE_SCHEMA.names if name not in df.columns
        )
        return super().conform(df.selectExpr("*", *missing_lineage_exprs))
