"""Test that erasure removes a customer's PII from every file without affecting others. All personal data is synthetic."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import day

from tests.corner_shop import DAY, NEXT_DAY, make_transaction
from tests.helpers import assert_rows_equal, list_data_files, make_df, fail_after_moves
from tillhouse.functions.dates import ONE_DAY
from tillhouse.jobs import customer_tables, landing_loads, privacy, queries
from tillhouse.jobs.transform import Transform, backfill
from tillhouse.plans.dimensions import DIM_CUSTOMERS, build_customer_history
from tillhouse.plans.marts import CUSTOMER_AVG
from tillhouse.schemas import CUSTOMERS, TRANSACTIONS
from tillhouse.streaming.feeds import ReplayFeed, replay
from tillhouse.streaming.ingest import append_fact, get_streaming_fact_table

RECORDS = [
    ("customers", "C2,Budi,budi@mail.test,21/07/2025 14:05"),
    ("customers", '"C2","Budi'),
    ("transactions", 'T9,"C2,P1'),
    ("transactions", "T10,C1,P1"),
]


@pytest.fixture
def filled(spark, shop, warehouse):
    """Populate the warehouse so that C2 has two names and appears in every table type. Return an erasure request for C2."""
    data = shop(
        raw_customers=[
            ("C2", "Budi B.", None, "2025-07-21 08:00:00"),
            ("C3", "Dewi", None, "2025-07-22 08:00:00"),
        ],
        landing_records=[
            (n, f"staging/{table}/a.csv", n + 2, text)
            for n, (table, text) in enumerate(RECORDS)
        ],
    )
    backfill(data, warehouse, NEXT_DAY, NEXT_DAY + ONE_DAY)
    landing_loads.archive_records(data.landing_records, warehouse)
    for table in (CUSTOMERS, TRANSACTIONS):
        landing_loads.load_with_quarantine(data.landing_records, warehouse, table)
    customer_tables.upsert_customers(
        [("first", shop().customers), ("second", data.customers)], warehouse
    )
    warehouse.publish("dim_customers_history", build_customer_history(data.customers))
    return make_df(
        spark, "customer_id string", [("C2",), ("C2",), ("nobody",), (None,)]
    )


def find_files_containing(warehouse, text):
    def read_content(path):
        return (
            str(pq.ParquetFile(path).read().to_pylist())
            if path.suffix == ".parquet"
            else path.read_text()
        )

    return [
        path
        for path in list_data_files(warehouse.root.path)
        if text in read_content(path)
    ]


def test_redaction_removes_name_from_all_files_and_preserves_metrics(warehouse, filled):
    files_before = list_data_files(
        warehouse.staging(CUSTOMERS).day_folder(NEXT_DAY).path
    )
    privacy.redact_customers(warehouse, filled)
    landing_loads.release_from_quarantine(warehouse, CUSTOMERS)

    assert find_files_containing(warehouse, "udi") == []
    expected = [
        ("C1", "Ani", "ani@mail.test"),
        ("C2", None, None),
        ("C3", "Dewi", None),
    ]
    for table in (warehouse.landing(CUSTOMERS), warehouse.staging(CUSTOMERS)):
        assert_rows_equal(
            table.read().select("customer_id", "name", "email"),
            [*expected, expected[1]],
        )
    assert_rows_equal(
        warehouse.dimension(DIM_CUSTOMERS).read(), [row[:2] for row in expected]
    )
    assert_rows_equal(
        warehouse.mart(CUSTOMER_AVG).read([DAY]),
        [("C1", "Ani", DAY, 35 / 3), ("C2", None, DAY, 6.25)],
    )
    assert (
        Transform(warehouse, warehouse, as_of=True).audit().filter("differ").isEmpty()
    )
    assert (
        list_data_files(warehouse.staging(CUSTOMERS).day_folder(NEXT_DAY).path)
        == files_before
    )


def test_interrupted_erasure_completes_on_retry_and_anonymizes_sales(
    warehouse, filled, monkeypatch
):
    files_before = list_data_files(warehouse.fact.day_folder(NEXT_DAY).path)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        fail_after_moves(patch, 9)
        privacy.erase_customers(warehouse, filled)
    privacy.erase_customers(warehouse, filled)

    assert (
        find_files_containing(warehouse, "C2")
        == find_files_containing(warehouse, "udi")
        == []
    )
    assert_rows_equal(
        warehouse.read(TRANSACTIONS).groupBy("customer_id").count(),
        [("C1", 4), (None, 3)],
    )
    assert_rows_equal(
        warehouse.landed_records.read().select("record_text"),
        [('T9,",P1',), ("T10,C1,P1",)],
    )
    assert_rows_equal(
        customer_tables.get_current_customers_table(warehouse)
        .read()
        .select("customer_name"),
        [("Ani",), ("Dewi",)],
    )
    assert_rows_equal(
        warehouse.mart(CUSTOMER_AVG).read([DAY]),
        [("C1", "Ani", DAY, 35 / 3), (None, None, DAY, 6.25)],
    )
    assert (
        Transform(warehouse, warehouse, as_of=True).audit().filter("differ").isEmpty()
    )
    assert list_data_files(warehouse.fact.day_folder(NEXT_DAY).path) == files_before


def test_erasure_covers_streaming_fact_table_and_stream_resumes(spark, shop, warehouse):
    data = shop()
    feed = ReplayFeed(data.read(TRANSACTIONS), day("created_at"))
    feed.deliver_next()
    append_fact(feed.stream, data.products, warehouse).trigger(
        availableNow=True
    ).start().awaitTermination()
    assert find_files_containing(warehouse, "C2")
    privacy.erase_customers(warehouse, make_df(spark, "customer_id string", [("C2",)]))
    replay(lambda: append_fact(feed.stream, data.products, warehouse), feed)

    assert find_files_containing(warehouse, "C2") == []
    assert_rows_equal(
        get_streaming_fact_table(warehouse).read().groupBy("customer_id").count(),
        [("C1", 4), (None, 2)],
    )


def test_future_dated_sale_does_not_mark_active_customers_dormant(spark, shop):
    data = shop(
        raw_customers=[
            ("C3", "Dewi", None, "2025-05-01 08:00:00"),
            ("C4", "Eka", None, None),
        ],
        raw_transactions=[
            make_transaction(8, "C1", "P1", "S1", 1, "2026-07-21 10:00:00")
        ],
        daily_runs=[
            (1, "ingest", "2025-07-23", 1, "success", None),
            (2, "ingest", "2026-01-01", 1, "failed", None),
        ],
    )
    result_df = queries.dormant_customer_erasure(spark, data.path).select(
        "customer_id", "name"
    )
    assert_rows_equal(
        result_df, [("C1", "Ani"), ("C2", "Budi"), ("C3", None), ("C4", "Eka")]
    )
