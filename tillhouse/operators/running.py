"""Skew-resistant running sums, lag and lead that avoid sorting an entire key in one task.

A standard window sends all rows of a key to one task. Here rows are range-partitioned into similar sizes, so a key
can span partitions. One window runs within each partition, and a second carries aggregates across partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    desc,
    greatest,
    least,
    spark_partition_id,
    when,
    zeroifnull,
)

from tillhouse.session import materialize


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the preceding (or following) rows, with a function to combine two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    direction: Callable[[Column | str], Column] = asc

    def over(
        self, value: Column, keys: Sequence[str], order_by: Sequence[Column | str]
    ) -> Column:
        window = Window.partitionBy(*keys).orderBy(*map(self.direction, order_by))
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def _add(near: Column, far: Column) -> Column:
    return zeroifnull(near) + zeroifnull(far)


def sum_before(value: Column) -> RunningAggregate:
    """Sum ``value`` over the key's preceding rows; 0 for the first row."""
    return RunningAggregate(value, F.sum, _add)


def sum_after(value: Column) -> RunningAggregate:
    """Sum ``value`` over the key's following rows; 0 for the last row."""
    return RunningAggregate(value, F.sum, _add, desc)


def max_before(value: Column) -> RunningAggregate:
    """Take the maximum over the key's preceding rows. Equivalent to ``lag`` for a struct starting with the sort key."""
    return RunningAggregate(value, F.max, greatest)


def min_after(value: Column) -> RunningAggregate:
    """Take the minimum over the key's following rows. Equivalent to ``lead`` for the sort column itself."""
    return RunningAggregate(value, F.min, least, desc)


def add_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **aggs: RunningAggregate,
) -> DataFrame:
    """Add one column per entry in ``aggs``, computed per key in ascending ``order_by`` order. Null is a valid key.

    Rows that tie on ``keys`` and ``order_by`` share a partition, so pre-aggregate large ties. Range boundaries
    are sampled, so the partitioned rows are materialized to give both windows the same boundaries.
    """
    partitioned = materialize(
        rows.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        ),
        "slices",
    )
    group_keys = [*keys, "_slice"]
    partials = partitioned.groupBy(*group_keys).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items())
    )
    carryover = partials.select(
        *(col(key).alias(f"_carried_{key}") for key in group_keys),
        *(
            agg.over(col(name), keys, ["_slice"]).alias(f"_carried_{name}")
            for name, agg in aggs.items()
        ),
    )
    # Only keys that span a partition boundary have values to carry over, leaving at most two rows per partition.
    carryover = carryover.filter(
        " OR ".join(f"_carried_{name} IS NOT NULL" for name in aggs)
    )
    windowed = partitioned.withColumns(
        {name: agg.over(agg.value, group_keys, order_by) for name, agg in aggs.items()}
    )
    joined = windowed.join(
        carryover,
        [col(key).eqNullSafe(col(f"_carried_{key}")) for key in group_keys],
        "left",
    )
    combined = {
        name: agg.combine(col(name), col(f"_carried_{name}"))
        for name, agg in aggs.items()
    }
    return joined.withColumns(combined).drop("_slice", *carryover.columns)


def compute_value_ranks(
    rows: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Count the rows ``below``, ``equal`` to and ``above`` each distinct non-null number in ``value_col``, per key.

    These counts give exact ranks and quantiles, and any number of tied values collapses into a single row.
    """
    histogram = (
        rows.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("equal"))
    )
    return add_running_aggregates(
        histogram,
        keys,
        [value_col],
        below=sum_before(col("equal")),
        above=sum_after(col("equal")),
    )


def median_from_ranks(value_col: str) -> Column:
    """Return an aggregate for the exact median (the mean of the middle values) over ``compute_value_ranks`` output."""
    is_middle = F.abs(col("below") - col("above")) <= col("equal")
    return F.sum(when(is_middle, col(value_col))).cast("double") / count_if(is_middle)
