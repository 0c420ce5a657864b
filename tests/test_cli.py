"""End-to-end tests for the CLI commands, invoked as a scheduler would run them."""

from __future__ import annotations

import pytest

from tests.helpers import assert_rows_equal
from tillhouse.cli import main
from tillhouse.queries import QUERIES
from tillhouse.schemas import CUSTOMERS, PRODUCTS, TRANSACTIONS
from tillhouse.streaming.ingest import get_streaming_fact_table


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args, status=0):
        assert main([str(arg) for arg in args]) == status
        return "".join(capsys.readouterr())

    return run_cli


def test_batch_pipeline_sql_and_maintenance_commands(
    run, spark, shop, warehouse, tmp_path
):
    source = ("--data", shop().path)
    target = ("--warehouse", warehouse.root.path)
    date_args = ("--date", "2025-07-22")
    assert "load_transactions: 2025-07-21 to 2025-07-21" in run(
        "ingest", *source, *target, *date_args
    )
    run("transform", *target, *date_args)
    run("audit", *target, *date_args)
    run("register", *target)
    assert (
        spark.table("default.avg_transaction").filter("date = '2025-07-21'").count()
        == 3
    )
    assert "nothing to do" in run("backfill", *source, *target, *date_args, "--resume")
    run(
        "sql",
        *target,
        "--output",
        tmp_path / "total",
        "SELECT sum(total_amount) FROM fact_transactions",
    )
    assert_rows_equal(spark.read.parquet(str(tmp_path / "total")), [(47.5,)])

    run("ingest", *source, *target, *date_args, "--append")
    assert "transactions: 1 days rewritten" in run("compact", *target)
    assert "transactions 2025-07-21: 12 staged rows replaced by 6" in run(
        "resync", *source, *target, *date_args
    )
    (tmp_path / "ids.txt").write_text("C1\n")
    run("erase", *target, "--ids", tmp_path / "ids.txt")
    assert_rows_equal(warehouse.read(CUSTOMERS).select("name"), [("Budi",)])


def test_hourly_inserts_load_into_second_warehouse_via_landing_files(
    run, shop, warehouse, tmp_path
):
    base_dir = tmp_path / "base"
    first_warehouse = tmp_path / "first"
    date_args = ("--date", "2025-07-22")
    run(
        "insert-hour",
        "--data",
        shop().path,
        "--base",
        base_dir,
        "--hour",
        "2025-07-21T00",
        "--through",
        "2025-07-21T23",
    )
    run("ingest", "--from-base", base_dir, "--warehouse", first_warehouse, *date_args)
    for command in (
        ("load", "--landing", first_warehouse, *date_args),
        ("dimensions",),
        ("recover", *date_args),
    ):
        run(*command, "--warehouse", warehouse.root.path)
    assert_rows_equal(
        warehouse.read(TRANSACTIONS).select("transaction_id"),
        [("T1",), ("T2",), ("T3",), ("T7",)],
    )


def test_streaming_jobs_ingest_inbox_files(run, shop, warehouse, tmp_path):
    data = shop()
    data.transactions.write.parquet(str(tmp_path / "inbox" / "first"))
    warehouse.staging(PRODUCTS).append(data.products)
    for job in ("staging", "fact"):
        run(
            "stream",
            job,
            "--inbox",
            tmp_path / "inbox",
            "--warehouse",
            warehouse.root.path,
        )
    assert (
        warehouse.read(TRANSACTIONS).count(),
        get_streaming_fact_table(warehouse).read().count(),
    ) == (7, 6)


def test_failed_step_exits_with_status_1_and_reports_logical_date(
    run, warehouse, tmp_path
):
    args = (
        "--data",
        tmp_path / "absent",
        "--warehouse",
        warehouse.root.path,
        "--date",
        "2025-07-22",
    )
    assert "failed for logical date 2025-07-22" in run("ingest", *args, status=1)


def test_expect_empty_fails_when_query_returns_rows(run, shop):
    check_args = ("--data", shop().path, "--expect-empty")
    run("query", "primary_key_violations", *check_args)
    assert "found rows" in run("query", "foreign_key_violations", *check_args, status=1)


def test_every_query_is_listed(run):
    assert [line.split()[0] for line in run("list").splitlines()] == list(QUERIES)
