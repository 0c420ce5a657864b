"""An equi-join that stays eligible for skew handling by adaptive query execution (AQE)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def is_broadcastable(lookup: DataFrame) -> bool:
    """Return whether the estimated size of ``lookup`` is within the broadcast threshold, so joins need no shuffle."""
    size_bytes = lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(size_bytes)) <= lookup.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to ``lookup`` on ``keys`` with matching names and types.

    No join hint is used, so Spark only broadcasts a side that is within the session's broadcast threshold.
    Otherwise AQE splits skewed partitions across tasks, but only if both sides read directly from the
    join's own shuffle and no downstream operator relies on its partitioning. A lookup that was just
    grouped by the join key, or a downstream grouping that includes it, silently disables the split.
    Adding a hash of the keys to the join condition gives the join its own partitioning.
    """
    lookup_keys = {key: f"_lookup_{key}" for key in keys}
    join_condition = F.hash(*keys) == F.hash(*lookup_keys.values())
    for key, lookup_key in lookup_keys.items():
        join_condition &= col(key) == col(lookup_key)
    if condition is not None:
        join_condition &= condition
    return rows.join(lookup.withColumnsRenamed(lookup_keys), join_condition, how).drop(
        *lookup_keys.values()
    )
