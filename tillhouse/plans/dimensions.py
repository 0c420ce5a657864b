"""The store, employee, product and customer dimensions, each holding every distinct staged version of a record."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillhouse.functions.dates import day_of
from tillhouse.operators.history import detect_changes, add_validity_periods
from tillhouse.operators.picking import get_max_per_key
from tillhouse.schemas import (
    CUSTOMERS,
    EMPLOYEES,
    PRICE,
    PRODUCTS,
    STORES,
    STRING,
    SourceTable,
    columns,
)


@dataclass(frozen=True, eq=False)
class Dimension:
    """A dimension table deduplicated on all columns rather than by ID, so a renamed store has one row per name."""

    source: SourceTable
    schema: StructType
    renamed: Mapping[str, str] = field(default_factory=dict)

    @property
    def name(self) -> str:
        return f"dim_{self.source.name}"

    def build(self, staged: DataFrame) -> DataFrame:
        return (
            staged.withColumnsRenamed(dict(self.renamed))
            .select(*self.schema.names)
            .distinct()
        )

    def history(self, staged: DataFrame) -> DataFrame:
        """Build the dimension with ``known_from``, the first day on which each row was staged."""
        grouped = staged.withColumnsRenamed(dict(self.renamed)).groupBy(
            *self.schema.names
        )
        return grouped.agg(F.min(day_of()).alias("known_from"))


DIM_STORES = Dimension(STORES, columns(store_id=STRING, store_name=STRING))
DIM_EMPLOYEES = Dimension(
    EMPLOYEES, columns(employee_id=STRING, employee_name=STRING, store_id=STRING)
)
DIM_PRODUCTS = Dimension(
    PRODUCTS, columns(product_id=STRING, product_name=STRING, price=PRICE)
)
DIM_CUSTOMERS = Dimension(
    CUSTOMERS,
    columns(customer_id=STRING, customer_name=STRING),
    {"name": "customer_name"},
)

DIMENSIONS = (DIM_STORES, DIM_EMPLOYEES, DIM_PRODUCTS, DIM_CUSTOMERS)


def build_customer_history(customers: DataFrame) -> DataFrame:
    """Build the SCD type 2 customer history, with one row per period of unchanged name and email address."""
    tracked_cols = ["customer_name", "email"]
    versions = customers.withColumnRenamed("name", "customer_name").filter(
        col("created_at").isNotNull()
    )
    changes = detect_changes(
        get_max_per_key(versions, ["customer_id", "created_at"], tracked_cols),
        "customer_id",
        tracked_cols,
    )
    history = add_validity_periods(changes.drop("previous"), "customer_id")
    return history.select(
        "customer_id",
        "version_no",
        *tracked_cols,
        "valid_from",
        "valid_to",
        "is_current",
    )
