"""Query entry points that run each data quality check against a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, hour

from tillhouse.operators.stacking import union_with_label
from tillhouse.quality import balances, completeness, keys, landed_files, values
from tillhouse.schemas import CUSTOMERS, SOURCE_TABLES, TRANSACTIONS
from tillhouse.sources.inputs import DataFolder


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys in each source table, distinguishing exact duplicates from conflicting rows."""
    data = DataFolder(spark, data_dir)
    return union_with_label(
        {
            table.name: keys.find_duplicate_keys(data.raw(table), table.key)
            for table in SOURCE_TABLES
        }
    )


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in employees and transactions that have no parent row."""
    return keys.find_orphan_keys(DataFolder(spark, data_dir).raw_tables())


def foreign_key_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the likely parent key for each orphan foreign key and classify the mismatch."""
    return keys.suggest_parent_keys(DataFolder(spark, data_dir).raw_tables())


def unused_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stores, employees, customers and products not referenced by any transaction."""
    return keys.find_unreferenced_parents(DataFolder(spark, data_dir).raw_tables())


def double_rung_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases recorded again under a new transaction id within a minute."""
    return keys.find_duplicate_purchases(DataFolder(spark, data_dir).transactions)


def column_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find malformed UUIDs, overlong strings and out-of-range integers in the source tables."""
    data = DataFolder(spark, data_dir)
    return union_with_label(
        {
            table.name: values.count_rule_violations(data.raw(table), table.key)
            for table in SOURCE_TABLES
        }
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile row counts, nulls, distinct values and string lengths for every column of the source tables."""
    data = DataFolder(spark, data_dir)
    return union_with_label(
        {table.name: values.profile_columns(data.raw(table)) for table in SOURCE_TABLES}
    )


def name_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stores, employees, customers and products whose name was staged with multiple spellings."""
    data = DataFolder(spark, data_dir)
    parent_tables = TRANSACTIONS.parents
    return union_with_label(
        {
            table.name: values.find_spelling_variants(
                data.raw(table), *table.schema.names[:2]
            )
            for table in parent_tables
        }
    )


def transaction_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure week-over-week drift in the store, quantity, payment method and hour of incoming transactions."""
    monitored_cols = {
        name: col(name) for name in ("store_id", "quantity", "payment_method")
    }
    return values.compute_weekly_drift(
        DataFolder(spark, data_dir).transactions,
        {**monitored_cols, "hour": hour("created_at")},
    )


def extract_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the daily ingest has data to land, for every table and logical date."""
    data = DataFolder(spark, data_dir)
    return completeness.build_extract_calendar(
        {table.name: data.raw(table) for table in SOURCE_TABLES}
    )


def hourly_batch_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's batch coverage and gaps for the two tables that are written hourly."""
    data = DataFolder(spark, data_dir)
    return completeness.compute_hourly_coverage(
        {table.name: data.raw(table) for table in (CUSTOMERS, TRANSACTIONS)}
    )


def late_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's transactions that no ingest run picked up."""
    data = DataFolder(spark, data_dir)
    return completeness.find_missed_transactions(data.transactions, data.daily_runs)


def arrival_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of each day's transactions by arrival delay in days."""
    return completeness.compute_arrival_curve(DataFolder(spark, data_dir).transactions)


def landing_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every landed file with its size, whether its header matches the schema, and whether it is a duplicate."""
    return landed_files.build_file_inventory(
        DataFolder(spark, data_dir).landing_records
    )


def landing_staging_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions that differ between the landed files and staging."""
    data = DataFolder(spark, data_dir)
    return balances.reconcile_landing_with_staging(
        data.landing_records, data.transactions
    )


def mart_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily row counts and amounts across staging, the fact table and the store marts."""
    data = DataFolder(spark, data_dir)
    return balances.compute_daily_balance(data.transactions, data.products, data.stores)


def fact_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each product with multiple staged rows inflates the fact table."""
    data = DataFolder(spark, data_dir)
    return balances.compute_product_fanout(data.transactions, data.products)
