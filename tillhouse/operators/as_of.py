"""As-of (point-in-time) join of each row to the version of its key in effect at the row's timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tillhouse.operators.joins import skew_join
from tillhouse.operators.running import max_before, add_running_aggregates


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    moment: str,
    since: str,
    how: str = "inner",
) -> DataFrame:
    """Join each row to the latest version of its key with ``since`` at or before ``moment``.

    ``versions`` must have one row per key and ``since``; a null ``since`` means the version has no lower time bound.
    Rows with a null ``moment`` or no matching version are dropped, unless ``how`` is ``left``.

    Versions and distinct lookup timestamps are unioned into one timeline, so the work is linear for any history length.
    """
    value_columns = [name for name in versions.columns if name not in (key, since)]
    version_starts = versions.select(
        key, col(since).alias(moment), struct(since, *value_columns).alias("_version")
    )
    lookups = df.filter(col(moment).isNotNull()).select(key, moment).distinct()
    timeline = version_starts.unionByName(lookups, allowMissingColumns=True)
    is_lookup = col("_version").isNull()
    forward_filled = add_running_aggregates(
        timeline, [key], [moment, is_lookup], _held=max_before(col("_version"))
    )
    matches = forward_filled.filter(is_lookup & col("_held").isNotNull())
    return skew_join(df, matches.select(key, moment, "_held.*"), [key, moment], how)
