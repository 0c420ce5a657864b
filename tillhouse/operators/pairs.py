"""Pair generation within groups using a tiled (salted) self-join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence


def tiled_pairs(
    rows: DataFrame, keys: Sequence[str], item: str, tiles: Column
) -> DataFrame:
    """Pair each row with the rows in its group that have a greater ``item``, prefixing their columns with ``other_``.

    Each group is split into ``tiles`` buckets, a number that must be constant within the group. The bucket is part
    of the join key, so a large group is distributed across tasks. Callers must keep groups small or bounded,
    because tiling does not reduce the number of pairs.
    """
    salted = rows.withColumn("_tile", pmod(F.hash(item), tiles.cast("int")))
    replicated = rows.select(
        *keys,
        explode(sequence(lit(0), tiles.cast("int") - 1)).alias("_tile"),
        *(
            col(name).alias(f"other_{name}")
            for name in rows.columns
            if name not in keys
        ),
    )
    return (
        salted.join(replicated, [*keys, "_tile"])
        .filter(col(item) < col(f"other_{item}"))
        .drop("_tile")
    )
