"""Primary and foreign key checks. Rows are aggregated per key before joining, so hot keys do not cause skew."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, left, length, lit, struct, when, xxhash64

from tillhouse.functions.dates import day_of, interval_literal, microseconds_between
from tillhouse.functions.text import normalize_label
from tillhouse.operators.joins import skew_join
from tillhouse.operators.running import max_before, add_running_aggregates
from tillhouse.operators.stacking import union_with_label
from tillhouse.plans.sales import deduplicate_transactions, filter_not_null
from tillhouse.schemas import TRANSACTIONS, SourceTable
from tillhouse.session import materialize

Tables = Mapping[SourceTable, DataFrame]

_PURCHASE_KEYS = ("customer_id", "store_id", "product_id", "quantity")


def find_duplicate_keys(df: DataFrame, key_col: str) -> DataFrame:
    """Return keys with multiple rows. A ``version_count`` of 1 means exact duplicates; more means conflicting rows."""
    versions = df.groupBy(*df.columns).count()
    by_key = versions.groupBy(col(key_col).alias("key_value"))
    return by_key.agg(
        F.sum("count").alias("row_count"), count("*").alias("version_count")
    ).filter("row_count > 1")


def find_orphan_keys(tables: Tables) -> DataFrame:
    """Return foreign key values that have no parent row, with their row count and earliest ``created_at``."""
    foreign_keys = union_with_label(
        {
            table.name: _unpivot_foreign_keys(table, df)
            for table, df in tables.items()
            if table.parents
        }
    )
    key_counts = foreign_keys.groupBy("table_name", "column_name", "key_value").agg(
        count("*").alias("row_count"), F.min("created_at").alias("first_created_at")
    )
    orphans = key_counts.join(
        _get_parent_keys(tables), ["column_name", "key_value"], "left_anti"
    )
    return orphans.select(*key_counts.columns).withColumnRenamed(
        "key_value", "missing_id"
    )


def suggest_parent_keys(tables: Tables) -> DataFrame:
    """Suggest a parent key for each orphan key that matches exactly one, in full or by prefix, after normalization.

    ``fault`` is ``case_or_spaces``, ``cut_short``, ``ambiguous`` or ``unknown``. Parent keys are truncated to each
    length found among the orphan keys, which turns prefix matching into an equi-join.
    ``matched_length`` is the number of matching characters; short matches may be coincidental.
    """
    orphans = materialize(
        find_orphan_keys(tables).withColumn("form", normalize_label("missing_id")),
        "missing-parents",
    )
    lengths = orphans.select("column_name", length("form").alias("cut"))
    parent_keys = _get_parent_keys(tables).select(
        "column_name", "key_value", normalize_label("key_value").alias("form")
    )
    longer_keys = skew_join(
        parent_keys,
        lengths.distinct(),
        ["column_name"],
        condition=col("cut") < length("form"),
    )
    prefixes = parent_keys.unionByName(
        longer_keys.withColumn("form", left("form", "cut")).drop("cut")
    )
    candidates = prefixes.groupBy("column_name", "form").agg(
        count("*").alias("parents"), F.min("key_value").alias("parent")
    )
    fault = (
        when(col("parents").isNull(), "unknown")
        .when(col("parents") > 1, "ambiguous")
        .when(normalize_label("parent") == col("form"), "case_or_spaces")
        .otherwise("cut_short")
    )
    return orphans.join(candidates, ["column_name", "form"], "left").select(
        "table_name",
        "column_name",
        "missing_id",
        "row_count",
        fault.alias("fault"),
        when(col("parents") == 1, col("parent")).alias("suggested_id"),
        when(col("parents") == 1, length("form")).alias("matched_length"),
    )


def find_unreferenced_parents(tables: Tables) -> DataFrame:
    """Return the stores, employees, customers and products not referenced by any transaction."""
    referenced = (
        _unpivot_foreign_keys(TRANSACTIONS, tables[TRANSACTIONS])
        .select("column_name", "key_value")
        .distinct()
    )
    unreferenced = _get_parent_keys(tables).join(
        referenced, ["column_name", "key_value"], "left_anti"
    )
    return unreferenced.select("table_name", "key_value", "first_created_at")


def _unpivot_foreign_keys(table: SourceTable, df: DataFrame) -> DataFrame:
    """Unpivot to one row per non-null foreign key, so a single scan covers all of the table's keys."""
    key_cols = [parent.key for parent in table.parents]
    return filter_not_null(
        df.unpivot("created_at", key_cols, "column_name", "key_value"), "key_value"
    )


def _get_parent_keys(tables: Tables) -> DataFrame:
    keys_by_table = {
        parent.name: tables[parent].select(
            lit(parent.key).alias("column_name"),
            col(parent.key).alias("key_value"),
            "created_at",
        )
        for parent in TRANSACTIONS.parents
    }
    grouped = union_with_label(keys_by_table).groupBy(
        "table_name", "column_name", "key_value"
    )
    return grouped.agg(F.min("created_at").alias("first_created_at"))


def find_duplicate_purchases(
    transactions: DataFrame, within_seconds: int = 60
) -> DataFrame:
    """Return transactions that repeat the previous one under a new id: same customer, store, product and quantity.

    Candidates are ordered globally so that identical purchases are adjacent, and each is compared with the previous
    row. This spreads the work over many tasks even when a faulty till keeps resending the same purchase.
    """
    created_at = col("created_at")
    previous_at = col("before.created_at")
    max_gap = interval_literal(seconds=within_seconds)
    order_cols = [*_PURCHASE_KEYS, "created_at", "transaction_id"]
    candidates = deduplicate_transactions(
        _filter_duplicate_candidates(transactions, max_gap), _PURCHASE_KEYS
    )
    with_previous = add_running_aggregates(
        candidates, [], order_cols, before=max_before(struct(*order_cols))
    )
    is_same_purchase = col("before").dropFields(
        "created_at", "transaction_id"
    ) == struct(*_PURCHASE_KEYS)
    return with_previous.filter(
        is_same_purchase & (created_at <= previous_at + max_gap)
    ).select(
        "transaction_id",
        col("before.transaction_id").alias("previous_id"),
        "customer_id",
        "created_at",
        microseconds_between(previous_at, created_at).alias("gap_microseconds"),
    )


def _filter_duplicate_candidates(transactions: DataFrame, max_gap: Column) -> DataFrame:
    """Drop purchases that are unique within their day and not near midnight, which eliminates most rows."""
    purchases = filter_not_null(transactions, *_PURCHASE_KEYS, "created_at").withColumn(
        "purchase_day", xxhash64(*_PURCHASE_KEYS, day_of())
    )
    repeated = purchases.groupBy("purchase_day").count().filter(col("count") > 1)
    is_near_midnight = day_of(col("created_at") - max_gap) != day_of(
        col("created_at") + max_gap
    )
    joined = skew_join(
        purchases, materialize(repeated, "repeated-purchases"), ["purchase_day"], "left"
    )
    return joined.filter(col("count").isNotNull() | is_near_midnight)
