"""Tests for table storage: partition overwrites, crash recovery and lossless CSV round trips."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import raise_error

from tests.awkward_data import TEXTS
from tests.helpers import (
    assert_rows_equal,
    list_data_files,
    make_df,
    fail_after_moves,
    collect_tuples,
)
from tillhouse.jobs.repairs import compact, remove_repeats
from tillhouse.schemas import CUSTOMERS, DATE, STRING, columns
from tillhouse.session import create_scratch_folder
from tillhouse.sources.keyed import KeyedTable, overwritten
from tillhouse.sources.rewrites import append_once
from tillhouse.sources.tables import DayPartitionedTable, Table

NOTES_SCHEMA = columns(note=STRING, date=DATE)
MONDAY = date(2025, 7, 21)
TUESDAY = date(2025, 7, 22)
FRIDAY = date(2025, 7, 25)


@pytest.fixture
def table(spark, warehouse):
    notes_table = DayPartitionedTable(warehouse.root / "notes", NOTES_SCHEMA, "date")
    notes_table.append(
        make_df(spark, NOTES_SCHEMA, [("a", MONDAY), ("b", TUESDAY), ("c", None)])
    )
    return notes_table


def make_keyed_notes_table(warehouse):
    return KeyedTable(Table(warehouse.root / "keyed", NOTES_SCHEMA), ["note"])


def test_replace_clears_target_partitions_without_new_rows_and_preserves_others(
    spark, table
):
    original_files = list_data_files(table.day_folder(TUESDAY).path)
    table.replace(
        make_df(spark, NOTES_SCHEMA, [("new", FRIDAY)]), [MONDAY, FRIDAY, None]
    )

    assert_rows_equal(table.read(), [("b", TUESDAY), ("new", FRIDAY)])
    assert list_data_files(table.day_folder(TUESDAY).path) == original_files


def test_cleared_partition_can_be_repopulated(spark, table):
    table.replace(make_df(spark, NOTES_SCHEMA, []), [MONDAY])
    table.replace(make_df(spark, NOTES_SCHEMA, [("back", MONDAY)]), [MONDAY])
    assert_rows_equal(table.read([MONDAY]), [("back", MONDAY)])


def test_failed_replace_preserves_existing_rows(spark, table):
    failing_df = make_df(spark, NOTES_SCHEMA, [("x", MONDAY)]).withColumn(
        "note", raise_error("broken")
    )
    with pytest.raises(Exception, match="broken"):
        table.replace(failing_df, [MONDAY])
    assert_rows_equal(table.read([MONDAY]), [("a", MONDAY)])


def test_read_lists_only_files_in_requested_partitions(table):
    assert [
        path.split("/")[-2] for path in table.read([TUESDAY, FRIDAY]).inputFiles()
    ] == ["date=2025-07-22"]


def test_deduplication_rewrites_only_partitions_with_duplicates(spark, table):
    table.append(
        make_df(spark, NOTES_SCHEMA, [("a", MONDAY), ("c", None), ("other", TUESDAY)])
    )
    original_files = list_data_files(table.day_folder(TUESDAY).path)

    assert remove_repeats(table) == [None, MONDAY]
    assert_rows_equal(
        table.read(), [("a", MONDAY), ("b", TUESDAY), ("other", TUESDAY), ("c", None)]
    )
    assert list_data_files(table.day_folder(TUESDAY).path) == original_files
    assert remove_repeats(table) == []


def test_compaction_merges_small_files_and_preserves_duplicates(spark, table):
    table.append(make_df(spark, NOTES_SCHEMA, [("a", MONDAY)]))

    assert compact(table) == [MONDAY]
    assert len(list_data_files(table.day_folder(MONDAY).path)) == 1
    assert_rows_equal(table.read([MONDAY]), [("a", MONDAY)] * 2)
    assert compact(table) == []


def test_compaction_minimizes_file_count_for_large_partition(spark, table):
    for batch_id in range(9):
        table.append(
            make_df(
                spark, NOTES_SCHEMA, [(f"{batch_id}-{n}", FRIDAY) for n in range(7)]
            )
        )
    original_rows = collect_tuples(table.read())

    assert compact(table, rows_per_file=10) == [FRIDAY]
    assert len(list_data_files(table.day_folder(FRIDAY).path)) == 7
    assert_rows_equal(table.read(), original_rows)


@pytest.mark.parametrize(
    "moves", range(4), ids=["drafted", "emptied", "marked as emptied", "filled"]
)
@pytest.mark.parametrize(("rewrite", "copies"), [(remove_repeats, 1), (compact, 2)])
def test_interrupted_rewrite_recovers_without_data_loss_or_duplication(
    spark, table, monkeypatch, rewrite, copies, moves
):
    table.append(make_df(spark, NOTES_SCHEMA, [("a", MONDAY)]))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        fail_after_moves(patch, moves)
        rewrite(table)
    rewrite(table)
    assert_rows_equal(
        table.read(), [("a", MONDAY)] * copies + [("b", TUESDAY), ("c", None)]
    )
    assert len(list_data_files(table.folder.path)) == 3


@pytest.mark.parametrize("moves", range(7))
def test_append_once_is_idempotent_when_interrupted_at_any_file_move(
    spark, table, monkeypatch, moves
):
    original_rows = collect_tuples(table.read())
    batch_rows = [("a", MONDAY), ("a", MONDAY), ("new", FRIDAY)]
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        fail_after_moves(patch, moves)
        append_once(table, "first", make_df(spark, NOTES_SCHEMA, batch_rows))
    for _ in range(2):
        append_once(table, "first", make_df(spark, NOTES_SCHEMA, batch_rows))
    assert_rows_equal(table.read(), original_rows + batch_rows)
    assert len(list_data_files(table.folder.path)) == 5


def test_full_table_replace_is_atomic(spark, warehouse):
    table = Table(warehouse.root / "whole", NOTES_SCHEMA)
    df = make_df(spark, NOTES_SCHEMA, [("a", MONDAY)])
    table.replace(df)
    original_files = list_data_files(table.folder.path)
    with pytest.raises(Exception, match="broken"):
        table.replace(df.union(df.withColumn("note", raise_error("broken"))))
    assert (collect_tuples(table.read()), list_data_files(table.folder.path)) == (
        [("a", MONDAY)],
        original_files,
    )

    table.replace(df.limit(0))
    assert table.read().isEmpty()


def test_keyed_table_applies_each_batch_once_and_ignores_failed_merges(
    spark, warehouse, monkeypatch
):
    def upsert_note(batch_id, note, day):
        return make_keyed_notes_table(warehouse).merge(
            batch_id, make_df(spark, NOTES_SCHEMA, [(note, day)]), overwritten
        )

    assert upsert_note("week 1/3", "a", MONDAY)
    assert not upsert_note("week 1/3", "a", FRIDAY)
    with pytest.raises(Exception, match="broken"):
        failing_df = make_df(spark, NOTES_SCHEMA, [("a", MONDAY)]).withColumn(
            "date", raise_error("broken")
        )
        make_keyed_notes_table(warehouse).merge("week 2/3", failing_df, overwritten)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        fail_after_moves(patch, 0)
        upsert_note("week 2/3", "a", TUESDAY)
    assert upsert_note("week 3/3", None, FRIDAY)
    assert_rows_equal(
        make_keyed_notes_table(warehouse).read(), [("a", MONDAY), (None, FRIDAY)]
    )


def test_merge_writes_only_changed_rows_and_compaction_prunes_log(spark, warehouse):
    notes = [(f"note {n}", MONDAY) for n in range(50)]
    make_keyed_notes_table(warehouse).merge(
        "all", make_df(spark, NOTES_SCHEMA, notes), overwritten
    )
    make_keyed_notes_table(warehouse).merge(
        "two", make_df(spark, NOTES_SCHEMA, [("note 0", FRIDAY), notes[1]]), overwritten
    )
    assert make_keyed_notes_table(warehouse).log.read().count() == 51

    KeyedTable.of_log(*warehouse.further_tables()).compact()
    assert_rows_equal(
        make_keyed_notes_table(warehouse).log.read().select(*NOTES_SCHEMA.names),
        [("note 0", FRIDAY), *notes[1:]],
    )


def test_ledger_tracks_non_contiguous_dates(warehouse):
    warehouse.ledger.record("fact", [MONDAY, FRIDAY])
    assert warehouse.ledger.pending("fact", [MONDAY, TUESDAY, FRIDAY]) == [TUESDAY]
    assert warehouse.ledger.pending("other", [MONDAY]) == [MONDAY]


def test_landing_csv_round_trip_preserves_text_and_microseconds(spark, warehouse):
    texts = [
        *TEXTS,
        "null",
        "\ufeffmark",
        "nul\x00byte",
        '\\"',
        '","',
        "\n",
        "ends with return\r",
        "x" * 100_000,
    ]
    rows = [
        (first, second, first, "2025-10-05 02:15:00.000001")
        for first in texts
        for second in texts
    ]
    customers_df = make_df(spark, CUSTOMERS.schema, rows)
    landing = warehouse.landing(CUSTOMERS)
    landing.replace(customers_df)
    assert_rows_equal(landing.read().drop("created_date"), collect_tuples(customers_df))


def test_scratch_folder_is_under_session_checkpoint_dir(spark):
    folder = create_scratch_folder(spark, "test")
    assert folder.path.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
