"""Sums and ratios. Amounts stay exact decimals until the last step, so sums never depend on row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnull, lit, try_divide, xxhash64


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return coalesce(F.sum(column), lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two numeric columns as doubles; return null when the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def row_checksum(*column_names: str) -> Column:
    """Return a 64-bit row hash, cast to decimal so hashes sum to an order-independent checksum without overflow."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    return xxhash64(*column_names, *(isnull(name) for name in column_names)).cast(
        "decimal(20,0)"
    )
