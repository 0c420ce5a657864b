"""Column-level checks: source database type constraints, profiling and distribution drift."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    collate,
    count_if,
    explode,
    length,
    lit,
    trim,
    when,
)

from tillhouse.functions.dates import week_start
from tillhouse.functions.numbers import sum_or_zero
from tillhouse.operators.joins import skew_join
from tillhouse.plans.sales import filter_not_null
from tillhouse.schemas import STRING
from tillhouse.session import materialize

# Constraints from the source database schema: UUID columns, VARCHAR lengths and 32-bit integer columns.
UUID_COLUMNS = ("transaction_id", "customer_id", "employee_id")
MAX_LENGTHS = {
    "store_name": 100,
    "employee_name": 100,
    "name": 100,
    "email": 100,
    "product_name": 100,
    "category": 100,
    "payment_method": 50,
}
INTEGER_COLUMNS = ("stock", "quantity")

_UUID_PATTERN = r"\A\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"


def _get_violated_rule(column_name: str) -> Column | None:
    """Return an expression giving the violated rule's name (null if valid), or ``None`` if the column has no rule."""
    value = col(column_name)
    if column_name in UUID_COLUMNS:
        return when(~value.rlike(_UUID_PATTERN), "uuid")
    if column_name in MAX_LENGTHS:
        return when(length(value) > MAX_LENGTHS[column_name], "length")
    if column_name in INTEGER_COLUMNS:
        return when(~value.between(-(2**31), 2**31 - 1), "range")
    return None


def count_rule_violations(df: DataFrame, key_col: str) -> DataFrame:
    """Count the rows that violate the source database's constraints, per key and column."""
    rules = {
        name: rule
        for name in df.columns
        if (rule := _get_violated_rule(name)) is not None
    }
    invalid_rows = df.filter(coalesce(*rules.values()).isNotNull())
    rule_results = invalid_rows.select(
        col(key_col).alias("key_value"),
        *(rule.alias(name) for name, rule in rules.items()),
    )
    violations = rule_results.unpivot(
        "key_value", list(rules), "column_name", "rule_name"
    ).filter("rule_name IS NOT NULL")
    return violations.groupBy(*violations.columns).agg(F.count("*").alias("row_count"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null count, exact distinct count, empty string count and maximum length in one scan.

    Values are counted as narrow (column, string value) pairs, because multiple distinct counts in one aggregation
    would create a full-width copy of every row for each column.
    """
    as_strings = df.select(*(col(name).cast("string") for name in df.columns))
    value_counts = (
        as_strings.unpivot([], df.columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    all_columns = df.sparkSession.range(1).select(
        explode(lit(df.columns)).alias("column_name")
    )
    value, count = col("value"), col("count")
    is_string = col("column_name").isin(
        [field.name for field in df.schema if field.dataType == STRING]
    )
    by_column = value_counts.unionByName(all_columns, allowMissingColumns=True).groupBy(
        "column_name"
    )
    return by_column.agg(
        sum_or_zero(count).alias("row_count"),
        sum_or_zero(when(value.isNull(), count)).alias("null_count"),
        F.count(value).alias("distinct_count"),
        when(is_string, sum_or_zero(when(value == "", count))).alias("empty_count"),
        when(is_string, F.max(length(value))).cast("long").alias("max_length"),
    )


def find_spelling_variants(df: DataFrame, key_col: str, name_col: str) -> DataFrame:
    """Find keys whose name has multiple ``spellings`` that differ only in case, surrounding spaces or Unicode form.

    Each spelling is a separate dimension row, which duplicates the key's measures in the marts.
    """
    spellings = (
        filter_not_null(df, name_col)
        .select(col(key_col).alias("key_value"), name_col)
        .distinct()
    )
    by_name = spellings.groupBy(
        "key_value", collate(trim(name_col), "UNICODE_CI").alias("as_read")
    )
    spelling_counts = by_name.agg(
        F.min(name_col).alias("first_spelling"), F.count("*").alias("spellings")
    )
    return spelling_counts.filter("spellings > 1").drop("as_read")


def compute_weekly_drift(
    df: DataFrame, monitored_cols: Mapping[str, Column]
) -> DataFrame:
    """Measure week-over-week distribution drift for each of ``monitored_cols``, treating null as a value.

    ``distance`` is the total variation distance: the share of rows that would have to change value for the two
    weeks' distributions to match. ``new_values`` counts the values not seen in the previous week.
    """
    week_keys = ["column_name", "week_start"]
    string_cols = (
        column.cast("string").alias(name) for name, column in monitored_cols.items()
    )
    values = filter_not_null(df, "created_at").select(
        week_start().alias("week_start"), *string_cols
    )
    unpivoted = values.unpivot(
        "week_start", list(monitored_cols), "column_name", "value"
    )
    value_counts = materialize(
        unpivoted.groupBy(*week_keys, "value").count(), "value-counts"
    )
    totals = value_counts.groupBy(*week_keys).agg(F.sum("count").alias("row_count"))
    shares = skew_join(value_counts, totals, week_keys).withColumn(
        "share", col("count") / col("row_count")
    )
    previous_week = shares.selectExpr(
        "column_name",
        "date_add(week_start, 7) AS week_start",
        "value",
        "-share AS share",
    )
    deltas = shares.unionByName(previous_week, allowMissingColumns=True).groupBy(
        *week_keys, "value"
    )
    deltas = deltas.agg(
        F.sum("share").alias("move"),
        F.sum("count").alias("count"),
        (F.min("share") > 0).alias("is_new"),
    )
    weekly_drift = deltas.groupBy(*week_keys).agg(
        F.sum("count").alias("row_count"),
        count_if("is_new").alias("new_values"),
        when(~bool_and("is_new"), F.sum(F.abs("move")) / 2).alias("distance"),
    )
    return filter_not_null(weekly_drift, "row_count", "distance")
