"""Crash-safe table writes that use a draft directory so an interruption never loses or duplicates rows.

New rows are written once, to the draft. When the draft is complete, its files are moved into the table's partitions,
which a rewrite truncates first. Marker files track progress, and the next write first completes any interrupted
commit. Because the files are moved, no second copy of any row is left behind.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.operators.days import get_distinct_days
from tillhouse.session import run_in_parallel
from tillhouse.sources.tables import DRAFT_DIR, Days, DayPartitionedTable, Table

_PLANNED = "_planned"
_TO_EMPTY = "_to_empty"
_TO_FILL = "_to_fill"
_DONE = "_done"
_APPENDED = "_appended"


def rewrite_table(
    table: Table, df: DataFrame, days: Days | None = None, grouped: bool = False
) -> None:
    """Like ``table.replace``, for a ``df`` read from the same table. Call ``recover_pending_rewrite`` before reading it."""
    if _list_pending_partitions(table):
        raise RuntimeError(
            f"a stopped rewrite of {table.folder.path} must be finished first"
        )
    draft = table.at(table.folder / DRAFT_DIR)
    draft.start_over(df, grouped)
    _commit_draft(
        table,
        {folder.name for folder in (*table.partitions(days), *draft.partitions())},
        _TO_EMPTY,
    )


def append_once(table: Table, batch_id: str, df: DataFrame) -> None:
    """Append ``df`` unless ``batch_id`` was already appended. No key columns are required.

    The batch marker is written to the draft and committed with the data, so the table gets either both or neither.
    """
    recover_pending_rewrite(table)
    if (table.folder / _APPENDED / batch_id).exists():
        return
    draft = table.at(table.folder / DRAFT_DIR)
    draft.start_over(df)
    (draft.folder / _APPENDED).write_file(batch_id)
    _commit_draft(
        table, {_APPENDED, *(folder.name for folder in draft.partitions())}, _TO_FILL
    )


def recover_pending_rewrite(table: Table) -> None:
    """Complete an interrupted commit, if any. This must run before any other write to the affected partitions."""
    run_in_parallel(
        table.spark,
        [
            partial(_swap_partition, table, name)
            for name in _list_pending_partitions(table)
        ],
    )


def rewrite_days(
    table: DayPartitionedTable,
    get_affected_rows: Callable[[], DataFrame],
    build_replacement: Callable[[list[date | None]], DataFrame],
    grouped: bool | None = False,
) -> list[date | None]:
    """Overwrite the day partitions that contain affected rows with ``build_replacement(days)`` and return those days.

    Pass ``grouped=None`` if the stored rows are not shuffled; ``table.is_grouped`` then decides whether to repartition.
    """
    recover_pending_rewrite(table)
    days = (
        get_distinct_days(get_affected_rows(), table.partition)
        if table.stored_days()
        else []
    )
    if days:
        df = build_replacement(days)
        rewrite_table(
            table,
            df,
            days,
            table.is_grouped(df, filed_by_day=True) if grouped is None else grouped,
        )
    return days


def _commit_draft(table: Table, folder_names: set[str], initial_state: str) -> None:
    """Move the named draft directories into the table. A single rename of their marker directory is the commit point."""
    draft = table.folder / DRAFT_DIR
    for state in {_PLANNED, _TO_FILL, _DONE} - {initial_state}:
        (draft / state).make()
    for name in folder_names:
        (draft / _PLANNED).write_file(name)
    (draft / _PLANNED).move_to(draft / initial_state)
    recover_pending_rewrite(table)


def _list_pending_partitions(table: Table) -> list[str]:
    return [
        name
        for state in (_TO_EMPTY, _TO_FILL)
        for name in (table.folder / DRAFT_DIR / state).names()
    ]


def _swap_partition(table: Table, name: str) -> None:
    draft = table.folder / DRAFT_DIR
    partition = table.folder / name
    if (draft / _TO_EMPTY / name).exists():
        table.empty(partition)
        (draft / _TO_EMPTY / name).move_to(draft / _TO_FILL / name)
    partition.make()
    for file_name in (draft / name).names():
        (draft / name / file_name).move_to(partition / file_name)
    (draft / _TO_FILL / name).move_to(draft / _DONE / name)
