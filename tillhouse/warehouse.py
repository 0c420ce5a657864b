"""Warehouse layout: the location of each table under the root directory."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.dimensions import DIMENSIONS, Dimension
from tillhouse.plans.fact import FACT_SCHEMA, FACT_TABLE
from tillhouse.plans.marts import MARTS, Mart
from tillhouse.schemas import DATE, SOURCE_TABLES, STRING, SourceTable, columns
from tillhouse.session import create_scratch_folder
from tillhouse.sources.folders import Folder
from tillhouse.sources.inputs import LANDING_RECORDS_SCHEMA
from tillhouse.sources.landing import LANDING_PREFIX, LandingTable
from tillhouse.sources.ledger import CompletionLedger
from tillhouse.sources.staging import StagingTable
from tillhouse.sources.tables import DayPartitionedTable, Table, discover

# Subdirectory of a table that holds the state tables of the job maintaining it.
STATE_DIR = "_state"


class Warehouse:
    """Provides access to all tables under one root directory. Acts as a ``Source`` for staged data."""

    def __init__(self, spark: SparkSession, root: str | PathLike[str]) -> None:
        self.spark = spark
        self.root = Folder(spark, root)
        self.ledger = CompletionLedger(self.root / "_ledger")
        self.fact = DayPartitionedTable(self.root / FACT_TABLE, FACT_SCHEMA)
        self.landed_records = DayPartitionedTable(
            self.root / "landed_records",
            columns(LANDING_RECORDS_SCHEMA, created_date=DATE),
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch space, which lasts for the lifetime of the application."""
        return cls(spark, create_scratch_folder(spark, "warehouse").path)

    def landing(self, table: SourceTable) -> LandingTable:
        return LandingTable(self.root / LANDING_PREFIX / table.name, table.schema)

    def staging(self, table: SourceTable) -> StagingTable:
        return StagingTable(self.root / f"stg_{table.name}", table.schema)

    def quarantine(self, table: SourceTable) -> Table:
        return Table(
            self.root / f"quarantine_{table.name}",
            columns(LANDING_RECORDS_SCHEMA, problem=STRING),
        )

    def dimension(self, dimension: Dimension) -> Table:
        return Table(self.root / dimension.name, dimension.schema)

    def mart(self, mart: Mart) -> DayPartitionedTable:
        return DayPartitionedTable(
            self.root / mart.table,
            mart.schema,
            "date",
            small_days="store_id" in mart.schema.names,
        )

    def read(
        self, table: SourceTable, days: Collection[date] | None = None
    ) -> DataFrame:
        return self.staging(table).read(days).select(*table.schema.names)

    def publish(
        self,
        table_name: str,
        df: DataFrame,
        partition: str | None = None,
        small_days: bool = False,
        grouped: bool = False,
    ) -> DataFrame:
        """Overwrite the table ``table_name`` with ``df`` and read it back."""
        table = Table(self.root / table_name, df.schema)
        if partition:
            table = DayPartitionedTable(
                table.folder, df.schema, partition, small_days=small_days
            )
        table.replace(df, grouped=grouped)
        return table.read().select(*df.columns)

    def tables(self) -> list[Table]:
        """Return the staging, dimension, fact and mart tables."""
        return [
            *map(self.staging, SOURCE_TABLES),
            *map(self.dimension, DIMENSIONS),
            self.fact,
            *map(self.mart, MARTS),
        ]

    def further_tables(self) -> list[Table]:
        """Discover any other Parquet tables that batch or streaming jobs wrote under the root, including state tables."""
        declared_names = {
            LANDING_PREFIX,
            *(table.folder.name for table in self.tables()),
        }
        table_dirs = [
            self.root / name
            for name in self.root.names()
            if name not in declared_names and not name.startswith("_")
        ]
        state_dirs = [
            table_dir / STATE_DIR / name
            for table_dir in table_dirs
            for name in (table_dir / STATE_DIR).names()
        ]
        return [table for table in map(discover, table_dirs + state_dirs) if table]

    def register_views(self) -> None:
        """Register each table's current contents as a temporary view for this session's ``spark.sql`` queries."""
        for table in self.tables():
            table.read().createOrReplaceTempView(table.folder.name)

    def register_in_catalog(self, database: str) -> None:
        """Register all tables as external tables in ``database`` for dashboards. Call again to pick up new partitions."""
        for table in self.tables():
            table.create()
            table.location.make()
            qualified_name = f"`{database}`.`{table.folder.name}`"
            is_partitioned = isinstance(table, DayPartitionedTable)
            storage_clause = (
                f"USING parquet PARTITIONED BY ({table.partition})"
                if is_partitioned
                else "USING parquet"
            )
            statement = f"CREATE TABLE IF NOT EXISTS {qualified_name} ({table.schema.toDDL()}) {storage_clause} LOCATION :path"
            self.spark.sql(statement, args={"path": table.location.uri})
            if is_partitioned:
                self.spark.catalog.recoverPartitions(qualified_name)
            self.spark.catalog.refreshTable(qualified_name)
