"""Hourly inserts into the shops' base tables, enforcing primary and foreign key constraints.

A batch is one clock hour of ``created_at``. Whether a row is accepted depends only on the batches in which its
parents and its own id were first inserted, so any number of batches is validated in one pass without looping over hours.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    struct,
    unix_date,
    when,
)

from tillhouse.functions.dates import (
    created_on,
    day_of,
    day_range,
    hour_start,
    timestamp_literal,
)
from tillhouse.functions.numbers import sum_or_zero
from tillhouse.operators.days import get_distinct_days
from tillhouse.operators.joins import skew_join
from tillhouse.operators.layout import DayPartitioner
from tillhouse.operators.picking import get_first_per_key
from tillhouse.operators.stacking import union_with_label
from tillhouse.plans.sales import filter_not_null
from tillhouse.schemas import (
    CUSTOMERS,
    EMPLOYEES,
    PRODUCTS,
    SOURCE_TABLES,
    STORES,
    STRING,
    TRANSACTIONS,
    LONG,
    SourceTable,
    columns,
)
from tillhouse.session import run_in_parallel, materialize
from tillhouse.sources.folders import Folder
from tillhouse.sources.inputs import Source
from tillhouse.sources.tables import DayPartitionedTable, Table

# A master table is seeded only while its row count is below its threshold.
SEED_THRESHOLDS = {STORES: 1, EMPLOYEES: 1, PRODUCTS: 30}

_TABLE_LOAD_ORDER = ((STORES, PRODUCTS, CUSTOMERS), (EMPLOYEES,), (TRANSACTIONS,))
_LAST_BATCH_NUMBER = 2**31 - 1


class BaseTables:
    """The five keyed base tables under one folder, along with the validation results for their incoming rows.

    Acts as a ``Source`` for the ingest job. Transactions are partitioned by day. Transactions that share an id are
    exact duplicates, so an id lookup only reads that day's partition.
    """

    def __init__(self, root: Folder) -> None:
        self.root = root

    def table(self, table: SourceTable) -> Table:
        return (Table if table.editable else DayPartitionedTable)(
            self.root / table.name, table.schema
        )

    def read(
        self, table: SourceTable, days: Collection[date] | None = None
    ) -> DataFrame:
        df = self.table(table).read(days).select(*table.schema.names)
        return df if days is None else df.filter(created_on(days))

    def verdicts(self, table: SourceTable, delivery: str) -> Table:
        """Return a delivery's validation results: ``inserted``/``refused`` counts and rejection ``reason`` per distinct row."""
        folder = self.root / f"verdicts_{table.name}" / f"delivery={delivery}"
        return Table(
            folder, columns(table.schema, inserted=LONG, refused=LONG, reason=STRING)
        )

    def refused(self, table: SourceTable, delivery: str) -> DataFrame:
        """Return the rows in a delivery that were rejected as an ``orphan`` or a ``duplicate``."""
        return (
            self.verdicts(table, delivery).read().filter("refused > 0").drop("inserted")
        )


def insert_hour(
    source: Source, base_tables: BaseTables, logical_hour: datetime
) -> None:
    """Run one logical hour: seed master tables below their thresholds and insert its customers and transactions."""
    insert_hours(source, base_tables, logical_hour, logical_hour)


def insert_hours(
    source: Source, base_tables: BaseTables, first_hour: datetime, last_hour: datetime
) -> None:
    """Insert a range of logical hours in one idempotent pass, equivalent to running them sequentially.

    Inserted rows have ``created_at`` truncated to the hour.
    """
    start, last_start = (
        hour.replace(minute=0, second=0, microsecond=0)
        for hour in (first_hour, last_hour)
    )
    end = last_start + timedelta(hours=1)
    days = day_range(start.date(), last_start.date())
    in_range = (col("created_at") >= timestamp_literal(start)) & (
        col("created_at") < timestamp_literal(end)
    )

    def insert(table: SourceTable) -> None:
        target = base_tables.table(table)
        threshold = SEED_THRESHOLDS.get(table)
        rows_needed = threshold and threshold - target.read().limit(threshold).count()
        if rows_needed == 0:
            return
        accepted = validate_key_constraints(
            source.read(table, days).filter(in_range), base_tables, table, days
        ).filter("inserted = 1")
        hour_aligned = accepted.withColumn("created_at", hour_start())
        target.append(
            _take_earliest_hours(hour_aligned, rows_needed)
            if rows_needed
            else hour_aligned
        )

    _insert_in_dependency_order(base_tables, insert)


def insert_batches(
    source: Source,
    base_tables: BaseTables,
    delivery: str,
    days: Collection[date] | None = None,
) -> DataFrame:
    """Insert the rows for ``days`` (default: all) that satisfy the key constraints; count outcomes per table and hour.

    Validation results are persisted under the name ``delivery`` before any row is appended, so rerunning a
    delivery only completes the remaining work of an interrupted run.
    """

    def insert(table: SourceTable) -> None:
        results_table = base_tables.verdicts(table, delivery)
        is_resumed = results_table.is_complete()
        if not is_resumed:
            results_table.write_once(
                validate_key_constraints(
                    source.read(table, days), base_tables, table, days
                )
            )
        accepted = results_table.read().filter("inserted = 1")
        if is_resumed:
            accepted = accepted.join(
                _read_existing_ids(accepted, base_tables, table, days),
                table.key,
                "left_anti",
            )
        target = base_tables.table(table)
        # The results were written grouped by day, unless the join to existing ids shuffled them.
        is_grouped = isinstance(target, DayPartitionedTable) and target.is_grouped(
            accepted, not target.stored_days(days)
        )
        target.append(accepted, is_grouped)

    _insert_in_dependency_order(base_tables, insert)
    validation_results = union_with_label(
        {t.name: base_tables.verdicts(t, delivery).read() for t in SOURCE_TABLES}
    )
    reasons = {"duplicates": "duplicate", "orphans": "orphan"}
    return validation_results.groupBy(
        "table_name", hour_start().alias("batch_hour")
    ).agg(
        F.sum(col("inserted") + col("refused")).alias("offered"),
        F.sum("inserted").alias("inserted"),
        *(
            sum_or_zero(when(col("reason") == reason, col("refused"))).alias(name)
            for name, reason in reasons.items()
        ),
    )


def validate_key_constraints(
    offered: DataFrame,
    base_tables: BaseTables,
    table: SourceTable,
    days: Collection[date] | None = None,
) -> DataFrame:
    """Validate rows created on ``days``, accepting each new id in the first batch where it satisfies the constraints.

    Of the id's non-orphan rows in that batch, only the first is accepted, ordering by all columns with nulls last.
    """
    df = _with_is_orphan(offered, base_tables, table).select(
        *table.schema.names, "is_orphan"
    )
    is_first_valid = ~col("is_orphan")
    if table.editable:
        df = df.groupBy(*df.columns).count()
        sort_key = struct(
            _batch_number(),
            *(
                expr
                for name in table.schema.names
                for expr in (isnull(name), col(name))
            ),
        )
        min_sort_keys = (
            df.filter(is_first_valid)
            .groupBy(table.key)
            .agg(F.min(sort_key).alias("first_position"))
        )
        df = skew_join(df, min_sort_keys, [table.key], "left")
        is_first_valid = sort_key.eqNullSafe(col("first_position"))
    else:
        df = (
            DayPartitioner(offered, day_of(), [table.key])
            .counted(df)
            .select(*df.columns, "count")
        )
    existing_ids = _read_existing_ids(offered, base_tables, table, days).withColumn(
        "is_stored", lit(True)
    )
    inserted_count = (is_first_valid & col("is_stored").isNull()).cast("long")
    rejected_count = col("count") - inserted_count
    reason = when(col("is_orphan"), "orphan").when(rejected_count > 0, "duplicate")
    return skew_join(df, existing_ids, [table.key], "left").withColumns(
        {"inserted": inserted_count, "refused": rejected_count, "reason": reason}
    )


def _insert_in_dependency_order(
    base_tables: BaseTables, insert: Callable[[SourceTable], None]
) -> None:
    for table in SOURCE_TABLES:
        base_tables.table(table).create()
    for tables in _TABLE_LOAD_ORDER:
        run_in_parallel(
            base_tables.root.spark, [partial(insert, table) for table in tables]
        )


def _read_existing_ids(
    offered: DataFrame,
    base_tables: BaseTables,
    table: SourceTable,
    days: Collection[date] | None,
) -> DataFrame:
    target = base_tables.table(table)
    if days is None and not table.editable and target.partitions():
        days = get_distinct_days(offered, day_of())
    return target.read(days).select(table.key)


def _batch_number() -> Column:
    """Return a row's hourly batch number; rows with a null ``created_at`` sort last."""
    return coalesce(
        unix_date(day_of()) * 24 + F.hour("created_at"), lit(_LAST_BATCH_NUMBER)
    )


def _with_is_orphan(
    df: DataFrame, base_tables: BaseTables, table: SourceTable
) -> DataFrame:
    """Flag rows with a foreign key whose parent has not been inserted as of the row's batch.

    Only distinct foreign keys are joined to the parent tables. The few with violations are joined back to the rows.
    """
    is_orphan = lit(False)
    if table.parents:
        foreign_keys = [parent.key for parent in table.parents]
        join_keys = ["key", "id"]
        references = filter_not_null(
            df.withColumn("turn", _batch_number()).unpivot(
                "turn", foreign_keys, *join_keys
            ),
            "id",
        )
        parent_ids = {
            p.key: base_tables.read(p).select(
                col(p.key).alias("id"), _batch_number().alias("since")
            )
            for p in table.parents
        }
        joined = (
            references.groupBy(*join_keys)
            .agg(F.min("turn").alias("turn"))
            .join(union_with_label(parent_ids, "key"), join_keys, "left")
        )
        violations = materialize(
            joined.filter("since IS NULL OR since > turn"), "failing-references"
        )
        for key in foreign_keys:
            last_missing_batch = coalesce(
                col("since") - 1, lit(_LAST_BATCH_NUMBER)
            ).alias(f"{key}_missing_through")
            lookup = violations.filter(col("key") == key).select(
                col("id").alias(key), last_missing_batch
            )
            df = skew_join(df, lookup, [key], "left")
            is_orphan |= coalesce(
                _batch_number() <= col(f"{key}_missing_through"), lit(False)
            )
    return df.withColumn("is_orphan", is_orphan)


def _take_earliest_hours(df: DataFrame, min_rows: int) -> DataFrame:
    """Return the earliest whole batches needed to reach ``min_rows``. Expects ``created_at`` truncated to the hour."""
    last_hour = (
        df.select("created_at")
        .orderBy("created_at")
        .limit(min_rows)
        .agg(F.max("created_at"))
    )
    return df.filter(col("created_at") <= last_hour.scalar())


def seed_master_tables(source: Source, base_tables: BaseTables) -> DataFrame:
    """Seed stores, employees and products until they reach their thresholds, and return a per-batch report."""
    seed_tasks = [
        partial(seed, source.read(t), base_tables.table(t), t.key, threshold)
        for t, threshold in SEED_THRESHOLDS.items()
    ]
    reports = run_in_parallel(base_tables.root.spark, seed_tasks)
    return union_with_label(
        {
            table.name: report
            for table, report in zip(SEED_THRESHOLDS, reports, strict=True)
        }
    )


def seed(offered: DataFrame, target: Table, key: str, threshold: int) -> DataFrame:
    """Insert whole hourly batches in order while ``target`` has fewer than ``threshold`` rows.

    Every batch is accepted until the threshold is reached, so the row count before a batch follows from a running
    count of new ids; after that it stays constant. The window runs over hourly aggregates, not individual rows.
    """
    target.create()
    existing = target.read()
    incoming = filter_not_null(offered, "created_at").withColumn(
        "batch_hour", hour_start()
    )
    new_rows = get_first_per_key(
        incoming, [key], ["created_at", *offered.columns]
    ).join(existing, key, "left_anti")
    unioned = union_with_label(
        {
            "offered": incoming.select("batch_hour"),
            "new": new_rows.select("batch_hour"),
        },
        label="kind",
    )
    batch_stats = unioned.groupBy("batch_hour").agg(
        *(count_if(col("kind") == k).alias(k) for k in ("offered", "new"))
    )

    cumulative_window = Window.orderBy("batch_hour")
    initial_count = lit(existing.count()).cast("long")
    projected_count = initial_count + F.sum("new").over(cumulative_window)
    batch_stats = batch_stats.withColumns(
        {"size": projected_count, "taken": projected_count - col("new") < threshold}
    )
    rows_after = coalesce(
        F.max(when(col("taken"), col("size"))).over(cumulative_window), initial_count
    )
    rows_before = rows_after - when(col("taken"), col("new")).otherwise(0)
    batch_stats = batch_stats.withColumns(
        {"rows_before": rows_before, "rows_after": rows_after}
    )
    report = materialize(
        batch_stats.select(
            "batch_hour", "offered", "rows_before", "taken", "rows_after"
        ),
        "seed-report",
    )
    target.append(
        skew_join(
            new_rows,
            report.filter("taken").select("batch_hour"),
            ["batch_hour"],
            "left_semi",
        )
    )
    return report
