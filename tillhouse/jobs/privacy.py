"""Privacy jobs: permanent customer erasure on request, and PII redaction for dormant customers.

Both jobs scan every table under the warehouse root, including change logs and quarantined records, and rewrite
only the affected partitions. Rerun an interrupted job to complete it. Erase the customer from the source as well, or
the next ingest of those days will restore their data.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    regexp_replace,
    split,
    transform,
    translate,
    when,
)

from tillhouse.functions.dates import day_start
from tillhouse.operators.joins import is_broadcastable, skew_join
from tillhouse.plans.dimensions import DIM_CUSTOMERS
from tillhouse.plans.fact import compute_fact_measures
from tillhouse.plans.marts import CUSTOMER_AVG
from tillhouse.plans.records import HEADER_RECORD_NO, is_landed_for
from tillhouse.plans.sales import filter_not_null
from tillhouse.schemas import CUSTOMERS, TRANSACTIONS
from tillhouse.session import run_in_parallel, materialize
from tillhouse.sources.rewrites import (
    recover_pending_rewrite,
    rewrite_table,
    rewrite_days,
)
from tillhouse.sources.tables import Days, DayPartitionedTable, Table
from tillhouse.warehouse import Warehouse

log = logging.getLogger(__name__)

PII_COLUMNS = ("name", "customer_name", "email")

ErasureTransform = Callable[[DataFrame, Days | None], DataFrame]


def find_dormant_customers(
    customers: DataFrame, transactions: DataFrame, since: date
) -> DataFrame:
    """Return IDs of customers created before ``since`` with no purchase or update since. Older sales are not read."""
    activity = customers.select("customer_id", "created_at").union(
        transactions.select("customer_id", "created_at")
    )
    active_ids = (
        activity.filter(col("created_at") >= day_start(since))
        .select("customer_id")
        .distinct()
    )
    existing_ids = (
        customers.filter(col("created_at") < day_start(since))
        .select("customer_id")
        .distinct()
    )
    return existing_ids.join(active_ids, "customer_id", "left_anti")


def erase_customers(warehouse: Warehouse, customers: DataFrame) -> None:
    """Anonymize the transactions of ``customers`` and delete all their other rows.

    The customer mart is rewritten last because its daily anonymous row is recomputed from the fact table.
    """
    ids = _materialize_customer_ids(customers)
    mart = warehouse.mart(CUSTOMER_AVG)

    def anonymize_mart(rows: DataFrame, days: Days | None) -> DataFrame:
        anonymous_rows = CUSTOMER_AVG.figures(
            compute_fact_measures(
                warehouse.fact.read(days).filter("customer_id IS NULL")
            )
        )
        return filter_not_null(rows.filter(~_is_erased()), "customer_id").unionByName(
            anonymous_rows, allowMissingColumns=True
        )

    other_tables = [
        table
        for table in _get_customer_tables(warehouse)
        if table.folder.path != mart.folder.path
    ]
    run_in_parallel(
        warehouse.spark,
        [
            partial(
                _rewrite_affected_partitions, table, ids, lit(True), _anonymize_rows
            )
            for table in other_tables
        ],
    )
    _rewrite_affected_partitions(mart, ids, lit(True), anonymize_mart)


def redact_customers(warehouse: Warehouse, customers: DataFrame) -> None:
    """Null out the names and emails of ``customers``. IDs, timestamps and amounts are kept, so metrics are unchanged.

    Their raw customer records are deleted because a malformed record cannot be redacted reliably.
    """
    ids = _materialize_customer_ids(customers)

    def redact_table(table: Table) -> None:
        pii_cols = [name for name in table.schema.names if name in PII_COLUMNS]

        def redact_rows(rows: DataFrame, _: Days | None) -> DataFrame:
            if table.folder.name not in (DIM_CUSTOMERS.name, CUSTOMER_AVG.table):
                return rows.withColumns(
                    {name: when(~_is_erased(), col(name)) for name in pii_cols}
                )
            # These two tables have one row per customer name, so deduplicate after nulling the names.
            redacted = rows.filter(_is_erased()).withColumns(
                dict.fromkeys(pii_cols, lit(None))
            )
            return rows.filter(~_is_erased()).union(redacted.distinct())

        if pii_cols:
            _rewrite_affected_partitions(
                table, ids, coalesce(*pii_cols).isNotNull(), redact_rows
            )
        elif "record_text" in table.schema.names:
            is_customer_record = is_landed_for(CUSTOMERS)
            _rewrite_affected_partitions(
                table,
                ids,
                is_customer_record,
                lambda rows, _: rows.filter(~(_is_erased() & is_customer_record)),
            )

    run_in_parallel(
        warehouse.spark,
        [partial(redact_table, table) for table in _get_customer_tables(warehouse)],
    )


def _materialize_customer_ids(customers: DataFrame) -> DataFrame:
    ids = filter_not_null(customers, "customer_id").selectExpr(
        "customer_id AS erased_id", "true AS is_listed"
    )
    return materialize(ids.distinct(), "erased-ids")


def _is_erased() -> Column:
    return col("is_listed").isNotNull()


def _get_customer_tables(warehouse: Warehouse) -> list[Table]:
    tables = [
        *map(warehouse.landing, (CUSTOMERS, TRANSACTIONS)),
        *warehouse.tables(),
        *warehouse.further_tables(),
    ]
    return [
        table
        for table in tables
        if {"customer_id", "record_text"} & set(table.schema.names)
    ]


def _rewrite_affected_partitions(
    table: Table, ids: DataFrame, is_exposed: Column, change: ErasureTransform
) -> None:
    """Apply ``change`` to each partition, or unpartitioned table, with rows matching ``ids`` and ``is_exposed``."""

    def read_with_erasure_flag(days: Days | None = None) -> DataFrame:
        customer_id = (
            _extract_customer_id()
            if "record_text" in table.schema.names
            else col("customer_id")
        )
        return skew_join(
            table.read(days).withColumn("erased_id", customer_id),
            ids,
            ["erased_id"],
            "left",
        )

    def find_affected_rows() -> DataFrame:
        return read_with_erasure_flag().filter(_is_erased() & is_exposed)

    if (table.folder / "_spark_metadata").exists():
        if not find_affected_rows().isEmpty():
            log.warning(
                "%s belongs to a file sink and cannot be rewritten; rebuild it",
                table.folder.name,
            )
    elif isinstance(table, DayPartitionedTable):
        # A non-broadcast join loses the clustering by day, and detecting that at runtime would repeat its shuffles.
        grouped = None if is_broadcastable(ids) else False
        rewrite_days(
            table,
            find_affected_rows,
            lambda days: change(read_with_erasure_flag(days), days),
            grouped,
        )
    else:
        recover_pending_rewrite(table)
        if not find_affected_rows().isEmpty():
            rewrite_table(table, change(read_with_erasure_flag(), None))


def _anonymize_rows(rows: DataFrame, _: Days | None) -> DataFrame:
    if "record_text" in rows.columns:
        redacted_text = when(_is_erased(), _redact_record_customer_id()).otherwise(
            col("record_text")
        )
        return rows.filter(~(_is_erased() & is_landed_for(CUSTOMERS))).withColumn(
            "record_text", redacted_text
        )
    if "transaction_id" not in rows.columns:
        return rows.filter(~_is_erased())
    identifying_cols = [
        name for name in rows.columns if name in ("customer_id", *PII_COLUMNS)
    ]
    return rows.withColumns(
        {name: when(~_is_erased(), col(name)) for name in identifying_cols}
    )


def _extract_customer_id() -> Column:
    """Extract the customer ID by splitting on commas and stripping quotes, which also works on malformed records."""
    field_index = when(is_landed_for(CUSTOMERS), 0).when(is_landed_for(TRANSACTIONS), 1)
    customer_id = translate(get(split("record_text", ",", 3), field_index), '"', "")
    return when(
        (col("record_no") != HEADER_RECORD_NO) & (customer_id != ""), customer_id
    )


def get_landed_customer_ids(records: DataFrame) -> DataFrame:
    """Return the ``table_name`` and ``customer_id`` of each landed customer or transaction record."""
    table_name = coalesce(
        *(when(is_landed_for(table), table.name) for table in (CUSTOMERS, TRANSACTIONS))
    )
    data_records = records.filter(
        (col("record_no") != HEADER_RECORD_NO) & table_name.isNotNull()
    )
    return data_records.select(
        table_name.alias("table_name"), _extract_customer_id().alias("customer_id")
    )


def _redact_record_customer_id() -> Column:
    """Remove the customer ID from a raw transaction record, preserving quotes so its CSV validity is unchanged."""

    def redact_field(field: Column, index: Column) -> Column:
        return when(index == 1, regexp_replace(field, '[^"]+', "")).otherwise(field)

    return concat_ws(",", transform(split("record_text", ",", 3), redact_field))
