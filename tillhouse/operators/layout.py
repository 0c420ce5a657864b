"""Partitioning that lets an aggregation or join and a day-partitioned write share at most one shuffle."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    pmod,
    rand,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.operators.joins import skew_join

_MIN_ROWS_PER_TASK = 10_000
# A key sampled this often has roughly 10,000 rows or more. Sampling only affects routing; no rows are dropped.
_DRAWN_SHARE, _HOT_DRAWS = 0.001, 10


def get_num_tasks(rows: DataFrame, row_count: int, rows_per_task: int = 250_000) -> int:
    """Return the task count needed to stay within ``rows_per_task``, using all cores if there are enough rows."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(
        math.ceil(row_count / rows_per_task),
        min(cores, row_count // _MIN_ROWS_PER_TASK),
        1,
    )


def find_hot_key_hashes(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Sample ``rows`` and return the ``xxhash64`` of each key that has too many rows for a single task."""
    sample_counts = rows.sample(_DRAWN_SHARE, seed=0).groupBy(xxhash64(*keys)).count()
    return [
        row[0] for row in sample_counts.filter(col("count") >= _HOT_DRAWS).collect()
    ]


def lookup_by_day(day: Column, values_by_day: Mapping[date | None, int]) -> Column:
    """Look up each row's ``day``, which may be null, in ``values_by_day``."""
    entries = ", ".join(
        f"DATE'{key}', {value}L" for key, value in values_by_day.items() if key
    )
    day_value = try_element_at(expr(f"map({entries})"), day) if entries else lit(None)
    return (
        when(day.isNull(), lit(values_by_day.get(None)))
        .otherwise(day_value)
        .cast("long")
    )


class DayPartitioner:
    """Splits ``rows`` by day into evenly sized partitions, co-locating rows with the same ``day`` and ``keys``.

    The output can be written by day without another shuffle: small days stay together and large days are split.
    """

    def __init__(self, rows: DataFrame, day: Column, keys: Sequence[str]) -> None:
        self._day = day
        self._keys = list(keys)
        self._hash = xxhash64(*keys)
        sampled_hash = when(rand(0) < _DRAWN_SHARE, self._hash)
        counts = (
            rows.select(day.alias("day"), sampled_hash.alias("drawn"))
            .groupBy("day", "drawn")
            .count()
        )
        hot_hashes = collect_list(when(col("count") >= _HOT_DRAWS, col("drawn")))
        day_stats = (
            counts.groupBy("day")
            .agg(F.sum("count").alias("size"), hot_hashes.alias("hot"))
            .collect()
        )
        self._sizes = {
            row.day: row.size
            for row in sorted(day_stats, key=lambda row: row.day or date.min)
        }
        self._hot = [key_hash for row in day_stats for key_hash in row.hot]
        self.days = list(self._sizes)

    def counted(self, rows: DataFrame) -> DataFrame:
        """Return each distinct row with its number of occurrences in ``count``."""
        return self._counted(rows, self._sizes).drop("_task")

    def distinct(self, rows: DataFrame, existing: DataFrame | None = None) -> DataFrame:
        """Deduplicate ``rows``, excluding those that match a row in ``existing`` on day and non-null keys."""
        if existing is None:
            return self.counted(rows).drop("count")
        sizes = Counter(self._sizes) + Counter(
            dict(existing.groupBy(self._day).count().collect())
        )
        flagged = existing.dropna(subset=self._keys).withColumn("_is_known", lit(True))
        combined = self._counted(
            rows.unionByName(flagged, allowMissingColumns=True), sizes
        )
        is_known = F.max("_is_known").over(Window.partitionBy("_task", *self._keys))
        return (
            combined.withColumn("_is_known", is_known)
            .filter("_is_known IS NULL")
            .select(*rows.columns)
        )

    def join(self, rows: DataFrame, lookup: DataFrame, on: Sequence[str]) -> DataFrame:
        """Inner join ``rows`` to a ``lookup`` of any size. ``rows`` is read repeatedly and must be deterministic.

        Rows are shuffled directly to their target partition, which also receives the lookup rows it needs. Only hot
        keys are joined first and then rebalanced by day, in two shuffles whose skewed partitions Spark can split.
        """
        is_hot = self._hash.isin(self._hot) if self._hot else lit(False)
        num_tasks, assigned = self._placed(rows.filter(~is_hot), self._sizes)
        task_lookup = skew_join(
            assigned.select("_task", *on).distinct(), lookup, on
        ).repartitionById(num_tasks, "_task")
        # Unlike a sort-merge join, a hash join keeps adjacent rows together, which improves compression.
        joined = (
            assigned.repartitionById(num_tasks, "_task")
            .join(task_lookup.hint("shuffle_hash"), ["_task", *on])
            .drop("_task")
        )
        if not self._hot:
            return joined
        hot_joined = skew_join(rows.filter(is_hot), lookup, on).withColumn(
            "_day", self._day
        )
        return joined.unionByName(hot_joined.hint("rebalance", "_day").drop("_day"))

    def _counted(self, rows: DataFrame, sizes: Mapping[date | None, int]) -> DataFrame:
        """Count the occurrences of each distinct row, pre-aggregating hot keys before repartitioning."""
        counts = rows.withColumn("count", lit(1).cast("long"))
        if self._hot:
            is_hot = self._hash.isin(self._hot)
            counts = counts.filter(~is_hot).union(
                rows.filter(is_hot).groupBy(*rows.columns).count()
            )
        num_tasks, assigned = self._placed(counts, sizes)
        return (
            assigned.repartitionById(num_tasks, "_task")
            .groupBy("_task", *rows.columns)
            .agg(F.sum("count").alias("count"))
        )

    def _placed(
        self, rows: DataFrame, sizes: Mapping[date | None, int]
    ) -> tuple[int, DataFrame]:
        """Return the partition count and ``rows`` with each row's target partition ID in ``_task``."""
        *offsets, total_rows = accumulate(sizes.values(), initial=0)
        num_tasks = get_num_tasks(rows, total_rows)
        offset = lookup_by_day(self._day, dict(zip(sizes, offsets, strict=True)))
        position = offset + pmod(self._hash, lookup_by_day(self._day, sizes))
        return num_tasks, rows.withColumn(
            "_task", zeroifnull((position * num_tasks / max(total_rows, 1)).cast("int"))
        )
