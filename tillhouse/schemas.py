"""Column types, and the schemas and keys of the retail system's five source tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
# All timestamps share one clock and are timezone-naive, so results do not depend on the session time zone.
TIMESTAMP_NTZ = TimestampNTZType()
PRICE = DecimalType(18, 2)
AMOUNT = DecimalType(38, 2)


def columns(*base_schemas: StructType, **extra_fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by one nullable field per keyword argument."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in extra_fields.items()]
    )


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast the columns of ``df`` to match ``schema``."""
    return df.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    null_df = spark.range(0).selectExpr(*(f"NULL AS `{name}`" for name in schema.names))
    return conform(null_df, schema).filter(lit(False))


@dataclass(frozen=True, eq=False)
class SourceTable:
    """A table in the retail source system. Its staging table has the same schema.

    The first column is the primary key. A foreign key has the same name as its parent's primary key.
    Updates arrive as new rows with the same id; if the table is not ``editable``, such rows are duplicates.
    """

    name: str
    schema: StructType
    parents: tuple[SourceTable, ...] = ()
    editable: bool = True

    @property
    def key(self) -> str:
        return self.schema.names[0]


STORES = SourceTable(
    "stores", columns(store_id=STRING, store_name=STRING, created_at=TIMESTAMP_NTZ)
)
EMPLOYEES = SourceTable(
    "employees",
    columns(
        employee_id=STRING,
        employee_name=STRING,
        store_id=STRING,
        created_at=TIMESTAMP_NTZ,
    ),
    parents=(STORES,),
)
CUSTOMERS = SourceTable(
    "customers",
    columns(customer_id=STRING, name=STRING, email=STRING, created_at=TIMESTAMP_NTZ),
)
PRODUCTS = SourceTable(
    "products",
    columns(
        product_id=STRING,
        product_name=STRING,
        category=STRING,
        price=PRICE,
        stock=LONG,
        created_at=TIMESTAMP_NTZ,
    ),
)
TRANSACTIONS = SourceTable(
    "transactions",
    columns(
        transaction_id=STRING,
        customer_id=STRING,
        product_id=STRING,
        employee_id=STRING,
        store_id=STRING,
        quantity=LONG,
        payment_method=STRING,
        created_at=TIMESTAMP_NTZ,
    ),
    parents=(CUSTOMERS, PRODUCTS, EMPLOYEES, STORES),
    editable=False,
)

SOURCE_TABLES = (STORES, EMPLOYEES, CUSTOMERS, PRODUCTS, TRANSACTIONS)


def get_source_table(name: str) -> SourceTable:
    """Look up a source table by name."""
    for table in SOURCE_TABLES:
        if table.name == name:
            return table
    raise ValueError(
        f"unknown table {name!r}; choose from {', '.join(table.name for table in SOURCE_TABLES)}"
    )
