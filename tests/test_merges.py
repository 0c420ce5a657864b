"""Tests for merge and repair jobs: reruns must be idempotent and leave unrelated data unchanged."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from tests.corner_shop import DAY, NEXT_DAY, make_transaction
from tests.helpers import (
    assert_rows_equal,
    at,
    list_data_files,
    make_df,
    collect_tuples,
)
from tillhouse.functions.dates import ONE_DAY, day_of
from tillhouse.jobs import (
    catalogue,
    customer_tables,
    landing_loads,
    repairs,
    source_insert,
)
from tillhouse.jobs.late_products import LateProductFact
from tillhouse.jobs.resync import resync
from tillhouse.jobs.transform import Transform, backfill
from tillhouse.operators.days import compare_days
from tillhouse.plans.marts import STORE_SALES
from tillhouse.plans.sales import get_current_products
from tillhouse.schemas import CUSTOMERS, PRODUCTS, STORES, TRANSACTIONS
from tillhouse.sources.folders import Folder
from tillhouse.sources.inputs import OFFERS_SCHEMA, DataFolder
from tillhouse.sources.tables import Table


@pytest.fixture
def awkward(spark, data_dirs):
    return DataFolder(spark, data_dirs["awkward"])


def test_hourly_insert_stores_rejected_rows_and_is_idempotent(shop, warehouse):
    early_txn, valid_txn = (
        make_transaction(8 + n, "C3", "P1", "S1", 1, f"2025-07-21 {14 + n}:05:00")
        for n in range(2)
    )
    data = shop(
        raw_customers=[("C3", "Dewi", None, "2025-07-21 15:30:00")],
        raw_transactions=[early_txn, valid_txn, valid_txn],
    )
    base = source_insert.BaseTables(warehouse.root)
    source_insert.insert_batches(data, base, "first")

    rejected_df = base.refused(TRANSACTIONS, "first").select("transaction_id", "reason")
    assert_rows_equal(
        rejected_df,
        [("T4", "orphan"), ("T5", "orphan"), ("T8", "orphan"), ("T9", "duplicate")],
    )
    source_insert.insert_batches(data, base, "first")
    assert (
        source_insert.insert_batches(data, base, "second")
        .filter("inserted > 0")
        .isEmpty()
    )
    assert_rows_equal(
        base.table(TRANSACTIONS).read().select("transaction_id"),
        [(f"T{n}",) for n in (1, 2, 3, 6, 7, 9)],
    )


def test_hourly_runs_seed_once_and_feed_ingestion(shop, warehouse):
    data = shop(raw_stores=[("S3", "Too Late", "2025-07-21 12:10:00")])
    base = source_insert.BaseTables(warehouse.root / "base")
    for hour in ("00", "12", "12", "23"):
        source_insert.insert_hour(data, base, at(f"2025-07-21 {hour}:00"))
    timestamps_df = base.read(TRANSACTIONS).select(
        "transaction_id", col("created_at").cast("string").substr(12, 15)
    )
    assert_rows_equal(
        timestamps_df, [("T1", "00:00:00"), ("T3", "12:00:00"), ("T2", "23:00:00")]
    )
    assert base.read(STORES).count() == 2

    backfill(base, warehouse, NEXT_DAY, NEXT_DAY)
    assert_rows_equal(
        warehouse.mart(STORE_SALES).read(),
        [("S1", "Store One", DAY, 30.0), ("S2", "Store Two", DAY, 10.0)],
    )


@pytest.mark.parametrize("days", [None, [NEXT_DAY]])
def test_insert_prunes_transaction_partitions_to_batch_date(shop, warehouse, days):
    data = shop()
    base = source_insert.BaseTables(warehouse.root)
    source_insert.insert_batches(data, base, "history")
    validated_df = source_insert.validate_key_constraints(
        data.read(TRANSACTIONS, [NEXT_DAY]), base, TRANSACTIONS, days
    )
    partitions = {
        path.split("/")[-2]
        for path in validated_df.inputFiles()
        if "/transactions/" in path
    }
    assert partitions == {f"created_date={NEXT_DAY}"}


def test_seed_loads_whole_batches_and_stops_at_threshold(spark, warehouse):
    hours = {"P1": 8, "P2": 9, "P3": 9, "P4": 10}
    rows = [
        {"product_id": product_id, "created_at": f"2025-07-21 {hour:02}:30:00"}
        for product_id, hour in hours.items()
    ]
    source_df = make_df(spark, PRODUCTS.schema, rows)
    target = Table(warehouse.root / "products", PRODUCTS.schema)

    report_df = source_insert.seed(source_df, target, "product_id", threshold=2)
    assert_rows_equal(
        report_df.select("rows_before", "taken", "rows_after"),
        [(0, True, 1), (1, True, 3), (3, False, 3)],
    )
    assert (
        source_insert.seed(source_df, target, "product_id", threshold=2)
        .filter("taken")
        .isEmpty()
    )
    assert_rows_equal(target.read().select("product_id"), [("P1",), ("P2",), ("P3",)])


def test_insert_if_absent_only_adds_new_products(spark, shop, warehouse):
    table = Table(warehouse.root / "catalogue", catalogue.FLAGGED_CATALOGUE_SCHEMA)
    table.append(shop().products.withColumn("inserted", lit(False)))
    rows = [(1, "P1", "99.00"), (2, "P3", "4.00"), (3, "P3", "5.00")]
    offers_df = make_df(
        spark,
        OFFERS_SCHEMA,
        [{"offer_id": n, "product_id": key, "price": price} for n, key, price in rows],
    )
    for _ in range(2):
        catalogue.insert_if_absent(table, offers_df)

    expected = [
        ("P1", Decimal("10.00")),
        ("P2", Decimal("2.50")),
        ("P3", Decimal("4.00")),
    ]
    assert_rows_equal(table.read().select("product_id", "price"), expected)


def test_offer_upsert_is_idempotent(awkward):
    upserted_df = catalogue.upserted(
        get_current_products(awkward.products), awkward.offers
    )
    assert_rows_equal(
        catalogue.upserted(upserted_df, awkward.offers), collect_tuples(upserted_df)
    )


def test_customer_dimension_is_independent_of_batch_order(spark, awkward, warehouse):
    batches = customer_tables.split_into_weekly_batches(awkward.customers, "created_at")
    single_batch_df = customer_tables.upsert_customers(
        [("all", awkward.customers)], warehouse.temporary(spark)
    )
    replayed_batches = [*reversed(batches), ("resent", batches[1][1])]
    assert_rows_equal(
        customer_tables.upsert_customers(replayed_batches, warehouse),
        collect_tuples(single_batch_df),
    )


def test_customer_totals_ignore_duplicate_batches_and_include_late_sales(
    shop, warehouse
):
    late_txn = (
        *make_transaction(8, "C2", "P1", "S1", 2, "2025-07-21 10:00:00")[:-1],
        "2025-08-05 10:00:00",
    )
    data = shop(raw_transactions=[late_txn, late_txn])
    batches = customer_tables.batch_sales_by_week(data.transactions, data.products)
    totals_df = customer_tables.merge_customer_totals(batches * 2, warehouse)
    assert_rows_equal(
        totals_df.select("customer_id", "sale_count", "revenue"),
        [("C1", 4, 85.0), ("C2", 3, 32.5)],
    )


@pytest.mark.parametrize(
    "load", [landing_loads.load_with_quarantine, landing_loads.load_whole_files]
)
def test_landing_load_is_idempotent(awkward, warehouse, load):
    def load_and_count_rows():
        load(awkward.landing_records, warehouse, TRANSACTIONS)
        return (
            warehouse.read(TRANSACTIONS).count(),
            warehouse.quarantine(TRANSACTIONS).read().count(),
        )

    initial_counts = load_and_count_rows()
    assert initial_counts[0] > 0
    assert load_and_count_rows() == initial_counts


def test_repairable_records_are_released_from_quarantine_once(shop, warehouse):
    # Synthetic malformed records.
    suffixes = [
        "3.0,card,21/07/2025 14:05",
        " 4 ,card,2025-07-21T15:00:00",
        "3.5,card,",
        ".0,card,",
        ",,31/11/2025",
    ]
    records = [
        (n, "staging/transactions/a.csv", n + 2, f"T{n},C1,P1,E1,S1,{suffix}")
        for n, suffix in enumerate(suffixes)
    ]
    landing_loads.load_with_quarantine(
        shop(landing_records=records).landing_records, warehouse, TRANSACTIONS
    )
    for _ in range(2):
        landing_loads.release_from_quarantine(warehouse, TRANSACTIONS)

    staged_df = warehouse.read(TRANSACTIONS).select(
        "transaction_id", "quantity", "created_at"
    )
    assert_rows_equal(
        staged_df,
        [("T0", 3, at("2025-07-21 14:05")), ("T1", 4, at("2025-07-21 15:00"))],
    )


def test_merge_by_key_rerun_writes_no_files(awkward, warehouse):
    landing_loads.merge_by_key(awkward.landing_records, warehouse, TRANSACTIONS)
    files_before = list_data_files(warehouse.root.path)
    landing_loads.merge_by_key(awkward.landing_records, warehouse, TRANSACTIONS)
    assert files_before and list_data_files(warehouse.root.path) == files_before


@pytest.mark.parametrize(
    ("policy", "staged"), [("strict", ["C1"]), ("quarantine", ["C1", "C3", "C4"])]
)
def test_load_folders_reads_requested_partitions_and_applies_error_policy(
    spark, warehouse, tmp_path, policy, staged
):
    root = Folder(spark, tmp_path / "landing")
    # Synthetic CSV files; the second has an unterminated quote.
    files = [
        'h\nC1,"two\nlines, ""quoted""",,2025-07-20 08:00:00\n',
        'h\nC2,"open,,\nC3,x,,\nC4,"y",,',
    ]
    for index, content in enumerate(files):
        (root / f"staging/customers/created_date={DAY}").write_file(
            f"{index}.csv", content
        )
    (root / f"staging/customers/created_date={NEXT_DAY}").write_file(
        "0.csv", "h\nC5,,,\n"
    )

    for _ in range(2):
        malformed_files_df = landing_loads.load_folders(root, warehouse, [DAY], policy)
    assert_rows_equal(
        malformed_files_df,
        [("customers", f"staging/customers/created_date={DAY}/1.csv", 1)],
    )
    names = {"C1": 'two\nlines, "quoted"', "C3": "x", "C4": "y"}
    assert_rows_equal(
        warehouse.read(CUSTOMERS).select("customer_id", "name"),
        [(key, names[key]) for key in staged],
    )


def test_sale_with_late_arriving_product_is_backfilled_into_original_partition(
    shop, warehouse
):
    prices = [("4.00", "2025-07-23 09:00"), ("9.00", "2025-07-24 09:00")]
    data = shop(
        raw_products=[
            ("unknown", "Cocoa", "drinks", price, 5, created_at)
            for price, created_at in prices
        ]
    )
    job = LateProductFact(warehouse)
    later_days = [NEXT_DAY + ONE_DAY, NEXT_DAY + 2 * ONE_DAY]
    job.process(data, [DAY, NEXT_DAY])
    assert collect_tuples(job.waiting.read().select("transaction_id")) == [("T4",)]
    files_before = list_data_files(job.fact.day_folder(NEXT_DAY).path)

    for days in (later_days, later_days, [DAY]):
        job.process(data, days)
    backfilled_df = job.fact.read([DAY]).filter("added_on > created_date")
    assert_rows_equal(
        backfilled_df.select("transaction_id", "total_amount", "added_on"),
        [("T4", 12.0, later_days[0])],
    )
    assert (job.fact.read().count(), job.waiting.read().count()) == (7, 0)
    assert list_data_files(job.fact.day_folder(NEXT_DAY).path) == files_before


def test_only_days_with_late_rows_are_restated(shop, warehouse):
    data = shop(
        raw_transactions=[
            (
                *make_transaction(8, "C2", "P1", "S1", 2, "2025-07-22 10:00:00")[:-1],
                "2025-07-24 00:00:00",
            )
        ]
    )
    repairs.publish_store_sales(
        data.transactions.filter(~repairs.is_late()), data.products, warehouse
    )
    files_before = list_data_files(warehouse.fact.day_folder(DAY).path)

    assert repairs.restate_late_days(data.transactions, data.products, warehouse) == [
        NEXT_DAY
    ]
    assert_rows_equal(
        repairs.get_daily_store_sales_table(warehouse).read([NEXT_DAY]),
        [("S1", NEXT_DAY, 70.0)],
    )
    assert list_data_files(warehouse.fact.day_folder(DAY).path) == files_before


def test_resync_restages_only_changed_and_deleted_partitions(shop, warehouse):
    days = [DAY, NEXT_DAY, NEXT_DAY + ONE_DAY]
    stale_df = shop(
        raw_transactions=[
            make_transaction(8, "C1", "P1", "S1", 1, "2025-07-23 09:00:00")
        ]
    ).transactions
    warehouse.staging(TRANSACTIONS).append(stale_df.replace(5, 50, "quantity"))
    files_before = list_data_files(warehouse.staging(TRANSACTIONS).day_folder(DAY).path)
    data = shop()

    comparison_df = resync(data, warehouse, TRANSACTIONS, days)
    assert_rows_equal(
        comparison_df,
        [(days[0], 6, 6, False), (days[1], 1, 1, True), (days[2], 0, 1, True)],
    )
    assert_rows_equal(
        warehouse.read(TRANSACTIONS), collect_tuples(data.read(TRANSACTIONS))
    )
    assert (
        list_data_files(warehouse.staging(TRANSACTIONS).day_folder(DAY).path)
        == files_before
    )


def test_checksums_detect_value_moved_between_columns(spark):
    left_df, right_df = (
        make_df(spark, CUSTOMERS.schema, [{column: "x"}])
        for column in ("name", "email")
    )
    assert compare_days(left_df, right_df, day_of()).first().differ


def test_audit_detects_stale_marts_after_fact_rebuild(shop, warehouse):
    data = shop()
    Transform(data, warehouse).run([DAY, NEXT_DAY])
    repairs.rebuild_fact(
        data.transactions.replace(5, 50, "quantity"),
        data.products,
        warehouse,
        [NEXT_DAY],
    )

    stale_df = (
        Transform(data, warehouse).audit().filter("differ").select("mart", "date")
    )
    assert_rows_equal(
        stale_df,
        [
            (mart, NEXT_DAY)
            for mart in ("store_sales", "store_avg", "customer_avg", "top_product")
        ],
    )


def test_customer_surrogate_keys_are_stable(shop, warehouse):
    customer_tables.assign_customer_keys(shop().customers, warehouse)
    updated_customers_df = shop(
        raw_customers=[("C0", "Eka", None, "2025-07-01 00:00:00")]
    ).customers
    keys_df = customer_tables.assign_customer_keys(updated_customers_df, warehouse)
    assert_rows_equal(
        keys_df.select("customer_key", "customer_id"), [(1, "C1"), (2, "C2"), (3, "C0")]
    )
