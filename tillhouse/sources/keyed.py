"""Merge-on-read tables with one current row per key. Batches are merged without rewriting unchanged rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    equal_null,
    greatest,
    isnull,
    least,
    lit,
    struct,
)
from pyspark.sql.types import StructType

from tillhouse.functions.dates import is_in_days
from tillhouse.operators.joins import skew_join
from tillhouse.operators.picking import get_first_per_key
from tillhouse.schemas import BOOLEAN, LONG, columns
from tillhouse.sources.rewrites import recover_pending_rewrite, rewrite_table
from tillhouse.sources.tables import Days, DayPartitionedTable, Table

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

_CHANGELOG_SCHEMA = columns(change_no=LONG, is_removed=BOOLEAN)
_KEYS = "_keys"


class ColumnAggregator(NamedTuple):
    """Functions to aggregate a column within a batch and combine the result with the stored value. Both ignore nulls."""

    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


SUM = ColumnAggregator(F.sum, lambda old, new: coalesce(old + new, old, new))
LEAST = ColumnAggregator(F.min, least)
GREATEST = ColumnAggregator(F.max, greatest)


class KeyedTable:
    """A table backed by a changelog with the same layout as ``table``. The latest row for each key is current.

    A merge appends rows under a new ``change_no`` and commits by renaming its marker file to the batch ID. That single
    rename both publishes the rows and records the batch as applied, so the two are always consistent.
    """

    def __init__(self, table: Table, keys: Sequence[str]) -> None:
        self.folder = table.folder
        self.keys = list(keys)
        self._layout = table
        self.log = table.at(table.folder)
        self.log.schema = columns(table.schema, _CHANGELOG_SCHEMA)
        self._open, self._applied = self.folder / "_open", self.folder / "_batches"

    @classmethod
    def of_log(cls, changelog: Table) -> KeyedTable | None:
        """Return the keyed table backed by ``changelog``, or ``None`` if it has no key metadata."""
        key_markers = (changelog.folder / _KEYS).names()
        table = changelog.at(changelog.folder)
        table.schema = StructType(
            [
                field
                for field in changelog.schema
                if field.name not in _CHANGELOG_SCHEMA.names
            ]
        )
        return cls(table, key_markers[0].split(",")) if key_markers else None

    def read(
        self, days: Days | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, optionally filtered to ``days`` and semi-joined to ``among`` on all its columns."""
        return self._newest(days, among).select(*self._layout.schema.names)

    def merge(
        self,
        batch_id: str,
        rows: DataFrame,
        merge_fn: MergeFunction,
        join_keys: Sequence[str] = (),
        days: Days | None = None,
        unique: bool = False,
    ) -> bool:
        """Replace the matched rows with ``merge_fn(matched_df, rows)``, unless ``batch_id`` was already applied.

        A stored row matches if it is in ``days`` and has the same ``join_keys`` (default: all keys) as one of ``rows``.
        Only changes are written. Returns whether the batch was new.
        Set ``unique`` only if ``merge_fn`` returns one row per key; rows for new days can then skip change detection.
        """

        def compute_changes() -> DataFrame:
            matched_df = self.read(days, rows.select(*(join_keys or self.keys)))
            merged_df = self._layout.conform(merge_fn(matched_df, rows))
            is_new_partition = self._has_no_past(days) if unique else lit(False)
            inserts_df = merged_df.filter(is_new_partition).withColumn(
                "is_removed", lit(False)
            )
            return self._changes(matched_df, merged_df.filter(~is_new_partition)).union(
                inserts_df
            )

        return self._apply(batch_id, compute_changes)

    def accumulate(
        self,
        batch_id: str,
        rows: DataFrame,
        aggregators: Mapping[str, ColumnAggregator],
        days: Days | None = None,
        **derived: Column,
    ) -> bool:
        """Like ``merge``, but aggregate each column incrementally and compute the ``derived`` columns from the results.

        The changelog and the batch are each reduced map-side and shuffled once, on the same key.
        """

        def compute_changes() -> DataFrame:
            key = struct(*self.keys).alias("key")
            value_cols = [
                name for name in self._layout.schema.names if name not in self.keys
            ]
            changelog_df = self._published(days).select(
                key, struct(*value_cols).alias("old"), *_CHANGELOG_SCHEMA.names
            )
            existing_df = get_first_per_key(
                changelog_df, ["key"], [desc("change_no")]
            ).filter(~col("is_removed"))
            batch_agg = rows.select(key, *aggregators).groupBy("key")
            batch_agg = batch_agg.agg(
                *(agg.aggregate(name).alias(name) for name, agg in aggregators.items())
            )
            merged_cols = {
                name: agg.combine(col(f"old.{name}"), col(name))
                for name, agg in aggregators.items()
            }
            merged_df = (
                batch_agg.join(existing_df, "key", "left")
                .withColumns(merged_cols)
                .withColumns(derived)
            )
            changed_df = merged_df.filter(~equal_null("old", struct(*value_cols)))
            return changed_df.select(
                "key.*", *value_cols, lit(False).alias("is_removed")
            )

        return self._apply(batch_id, compute_changes)

    def _apply(self, batch_id: str, compute_changes: Callable[[], DataFrame]) -> bool:
        commit_marker = self._applied / quote(batch_id, safe="")
        if commit_marker.exists():
            return False
        recover_pending_rewrite(self.log)
        changes_df = compute_changes()
        (self.folder / _KEYS).write_file(",".join(self.keys))
        self._applied.make()
        change_no = self._applied.count() + len(self._open.names())
        self._open.write_file(str(change_no))
        self.log.append(changes_df.withColumn("change_no", lit(change_no)))
        (self._open / str(change_no)).move_to(commit_marker)
        return True

    def compact(self, days: Days | None = None) -> None:
        """Rewrite the changelog to keep only current rows, regardless of which runs wrote the older versions."""
        recover_pending_rewrite(self.log)
        if self.log.partitions(days):
            rewrite_table(self.log, self._newest(days), days)

    def _has_no_past(self, days: Days | None) -> Column:
        """Return a predicate for rows that can skip change detection because their key's partition has no stored rows."""
        if not self.log.partitions(days):
            return lit(True)
        if not (
            isinstance(self.log, DayPartitionedTable)
            and self.log.day_source in self.keys
        ):
            return lit(False)
        partition_col = col(self.log.partition)
        return partition_col.isNotNull() & ~is_in_days(
            partition_col, [day for day in self.log.stored_days(days) if day]
        )

    def _published(self, days: Days | None) -> DataFrame:
        return self.log.read(days).filter(
            ~col("change_no").isin([int(name) for name in self._open.names()])
        )

    def _newest(self, days: Days | None, among: DataFrame | None = None) -> DataFrame:
        df = self._published(days)
        if among is not None:
            join_key = struct(*among.columns).alias("scope")
            df = skew_join(
                df.select("*", join_key),
                among.distinct().select(join_key),
                ["scope"],
                "left_semi",
            )
        return get_first_per_key(df, self.keys, [desc("change_no")]).filter(
            ~col("is_removed")
        )

    def _changes(self, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        sides = [
            df.select(*self.keys, struct("*").alias(side))
            for side, df in (("old", old_df), ("new", new_df))
        ]
        grouped = (
            sides[0].unionByName(sides[1], allowMissingColumns=True).groupBy(*self.keys)
        )
        diff_df = grouped.agg(
            F.max("old").alias("old"), F.max("new").alias("new")
        ).filter(~equal_null("old", "new"))
        changes_df = diff_df.select(
            coalesce("new", "old").alias("row"), isnull("new").alias("is_removed")
        )
        return changes_df.select("row.*", "is_removed")


def overwritten(_: DataFrame, rows: DataFrame) -> DataFrame:
    """Merge by replacing the matched rows with the batch's rows."""
    return rows


def merge_by_sum(*keys: str) -> MergeFunction:
    """Return a merge function that adds the batch's non-key columns to the stored values for each key."""

    def sum_by_key(existing_df: DataFrame, rows: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in rows.columns if name not in keys)
        return existing_df.select(*rows.columns).union(rows).groupBy(*keys).agg(*sums)

    return sum_by_key
