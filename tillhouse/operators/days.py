"""Operators over calendar days. Their groups are bounded by the date range, regardless of the row count per day."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    when,
)

from tillhouse.functions.numbers import row_checksum
from tillhouse.operators.stacking import union_with_label


def get_distinct_days(df: DataFrame, day: Column | str) -> list[date | None]:
    """Return the sorted distinct days in ``df``, with ``None`` first if any day is null."""
    return sorted(
        (row[0] for row in df.select(day).distinct().collect()),
        key=lambda d: d or date.min,
    )


def fill_missing_days(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the missing dates between each key's first and last ``date``, with nulls in the other columns.

    ``daily`` must have one row per key and date.
    """
    next_date = lead("date").over(Window.partitionBy(*keys).orderBy("date"))
    spans = daily.withColumn("_days", coalesce(datediff(next_date, "date"), lit(1)))
    exploded = spans.withColumn("_offset", explode(sequence(lit(0), col("_days") - 1)))
    value_cols = [name for name in daily.columns if name not in (*keys, "date")]
    return exploded.select(
        *keys,
        date_add("date", "_offset").alias("date"),
        *(when(col("_offset") == 0, col(name)).alias(name) for name in value_cols),
    )


def compare_days(expected: DataFrame, stored: DataFrame, day: Column) -> DataFrame:
    """Return both row counts per ``date``, and whether the tables ``differ`` in values or duplicate counts.

    Row checksums are summed per day, with opposite signs for the two tables. Only the partial aggregates are
    shuffled, so tables of any size can be compared without a join.
    """
    is_expected = col("side") == "expected"
    checksum = row_checksum(*expected.columns)
    by_day = union_with_label(
        {"expected": expected, "stored": stored}, label="side"
    ).groupBy(day.alias("date"))
    return by_day.agg(
        count_if(is_expected).alias("expected_rows"),
        count_if(~is_expected).alias("stored_rows"),
        (F.sum(when(is_expected, checksum).otherwise(-checksum)) != 0).alias("differ"),
    )
