"""The source table reader interface and its implementation for a directory of Parquet tables."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.dates import created_on, day_of
from tillhouse.operators.days import get_distinct_days
from tillhouse.operators.stacking import union_with_label
from tillhouse.schemas import (
    CUSTOMERS,
    DATE,
    EMPLOYEES,
    TIMESTAMP_NTZ,
    PRODUCTS,
    SOURCE_TABLES,
    STORES,
    STRING,
    TRANSACTIONS,
    LONG,
    SourceTable,
    columns,
)

DELIVERED_TRANSACTIONS_SCHEMA = columns(TRANSACTIONS.schema, arrived_at=TIMESTAMP_NTZ)
OFFERS_SCHEMA = columns(columns(offer_id=LONG), PRODUCTS.schema)
LANDING_RECORDS_SCHEMA = columns(
    record_id=LONG, file_path=STRING, record_no=LONG, record_text=STRING
)
DAILY_RUNS_SCHEMA = columns(
    run_id=LONG,
    job_name=STRING,
    logical_date=DATE,
    attempt=LONG,
    run_state=STRING,
    started_at=TIMESTAMP_NTZ,
)
ERASURE_REQUESTS_SCHEMA = columns(
    request_id=LONG, customer_id=STRING, requested_at=TIMESTAMP_NTZ
)

INPUT_SCHEMAS: dict[str, StructType] = {
    "raw_stores": STORES.schema,
    "raw_employees": EMPLOYEES.schema,
    "raw_customers": CUSTOMERS.schema,
    "raw_products": PRODUCTS.schema,
    "raw_transactions": DELIVERED_TRANSACTIONS_SCHEMA,
    "incoming_products": OFFERS_SCHEMA,
    "landing_records": LANDING_RECORDS_SCHEMA,
    "daily_runs": DAILY_RUNS_SCHEMA,
    "erasure_requests": ERASURE_REQUESTS_SCHEMA,
}


class Source(Protocol):
    """A provider of the five source tables: a data directory, a database or the warehouse's staging layer."""

    def read(
        self, table: SourceTable, days: Collection[date] | None = None
    ) -> DataFrame:
        """Read the table's declared columns, optionally filtered to rows created on ``days``."""


class DataFolder:
    """A directory with one ``<name>.parquet`` for each table in ``INPUT_SCHEMAS`` that a job needs."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def _load(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(
            f"{self.path}/{name}.parquet"
        )

    def raw(self, table: SourceTable) -> DataFrame:
        """Read all rows the stores delivered for ``table``, unvalidated and with any delivery metadata."""
        return self._load(f"raw_{table.name}")

    def raw_tables(self) -> dict[SourceTable, DataFrame]:
        return {table: self.raw(table) for table in SOURCE_TABLES}

    def read(
        self, table: SourceTable, days: Collection[date] | None = None
    ) -> DataFrame:
        df = self.raw(table).select(*table.schema.names)
        return df if days is None else df.filter(created_on(days))

    def days(self, table: SourceTable) -> list[date]:
        """Return the days on which ``table`` has rows."""
        return [day for day in get_distinct_days(self.raw(table), day_of()) if day]

    def last_day(self) -> date | None:
        """Return the latest creation date across all source tables."""
        timestamps_df = union_with_label(
            {
                table.name: self.raw(table).select("created_at")
                for table in SOURCE_TABLES
            }
        )
        return timestamps_df.agg(day_of(F.max("created_at"))).first()[0]

    @property
    def stores(self) -> DataFrame:
        return self.raw(STORES)

    @property
    def employees(self) -> DataFrame:
        return self.raw(EMPLOYEES)

    @property
    def customers(self) -> DataFrame:
        return self.raw(CUSTOMERS)

    @property
    def products(self) -> DataFrame:
        return self.raw(PRODUCTS)

    @property
    def transactions(self) -> DataFrame:
        """One row per line item; rows that share a ``transaction_id`` are exact duplicates."""
        return self.raw(TRANSACTIONS)

    @property
    def offers(self) -> DataFrame:
        """Incoming product rows for the catalogue; ``offer_id`` increases in arrival order."""
        return self._load("incoming_products")

    @property
    def landing_records(self) -> DataFrame:
        """Records from the pending CSV files in the landing zone; record 1 of each file is its header."""
        return self._load("landing_records")

    @property
    def daily_runs(self) -> DataFrame:
        """The scheduler's log of daily ingest and transform attempts."""
        return self._load("daily_runs")

    @property
    def erasure_requests(self) -> DataFrame:
        """Customer data erasure requests."""
        return self._load("erasure_requests")
