"""Change detection and validity periods for type 2 slowly changing dimensions (SCD).

Both operators expect one row per key and ``created_at``, and scale to keys with any number of versions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from tillhouse.operators.running import (
    max_before,
    min_after,
    sum_before,
    add_running_aggregates,
)


def detect_changes(
    versions: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return each key's first version and every version in which any of ``tracked_cols`` changed.

    The ``previous`` struct holds the preceding version and is null for the first.
    """
    lagged = add_running_aggregates(
        versions,
        [key],
        ["created_at"],
        previous=max_before(struct("created_at", *tracked_cols)),
    )
    return lagged.filter(
        ~col("previous").dropFields("created_at").eqNullSafe(struct(*tracked_cols))
    )


def add_validity_periods(versions: DataFrame, key: str) -> DataFrame:
    """Number each key's versions and add contiguous periods: ``valid_from`` inclusive, ``valid_to`` exclusive."""
    numbered = add_running_aggregates(
        versions,
        [key],
        ["created_at"],
        version_no=sum_before(lit(1)),
        valid_to=min_after(col("created_at")),
    )
    return numbered.withColumnRenamed("created_at", "valid_from").withColumns(
        {
            "version_no": (col("version_no") + 1).cast("int"),
            "is_current": col("valid_to").isNull(),
        }
    )
