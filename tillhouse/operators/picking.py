"""Top-N row selection per key, with map-side reduction before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct


def get_max_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the maximum row per key by ``order_by``. Nulls sort lowest and strings compare by code point.

    The result contains ``keys``, the ``order_by`` columns and any ``extra_aggs``, computed over all rows of the key.
    """
    aggregates = [aggregate.alias(name) for name, aggregate in extra_aggs.items()]
    grouped = df.groupBy(*keys).agg(
        F.max(struct(*order_by)).alias("_greatest"), *aggregates
    )
    return grouped.select(*keys, "_greatest.*", *extra_aggs)


def get_top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, with a 1-based row number in ``place``.

    Spark applies a window group limit before the shuffle (for ``n`` up to 1,000), so each task
    shuffles at most ``n`` rows of a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by ``order_by``, keeping all columns."""
    return get_top_n_per_key(df, keys, order_by, 1).drop("place")
