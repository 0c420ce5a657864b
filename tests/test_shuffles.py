"""Tests for the number of full-row shuffles in table writes and the distribution of rows across tasks."""

from __future__ import annotations

import re
from contextlib import redirect_stdout
from io import StringIO
from threading import Lock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    explode,
    least,
    lit,
    nullif,
    udf,
    when,
    xxhash64,
)

from tests.corner_shop import DAY, NEXT_DAY, make_transaction
from tests.helpers import (
    as_if_large,
    assert_rows_equal,
    list_data_files,
    collect_tuples,
)
from tillhouse.functions.dates import ONE_DAY
from tillhouse.jobs import customer_tables, privacy, repairs
from tillhouse.jobs.late_products import LateProductFact
from tillhouse.jobs.queries import customer_erasure, dormant_customer_erasure
from tillhouse.jobs.source_insert import BaseTables, insert_batches
from tillhouse.jobs.transform import Transform, backfill
from tillhouse.models.recommendations import recommend_products
from tillhouse.operators.basket_graph import compute_item_centrality
from tillhouse.operators.baskets import Baskets
from tillhouse.operators.layout import DayPartitioner
from tillhouse.plans.dimensions import DIM_CUSTOMERS
from tillhouse.plans.marts import CUSTOMER_AVG
from tillhouse.reports.dashboard import build_sales_cube
from tillhouse.reports.queries import dashboard_sales_export
from tillhouse.schemas import CUSTOMERS, TRANSACTIONS
from tillhouse.session import materialize
from tillhouse.sources.tables import DayPartitionedTable
from tillhouse.streaming.customers import Sessions, SignupPurchases
from tillhouse.streaming.feeds import ReplayFeed, replay
from tillhouse.streaming.ingest import stage_transactions
from tillhouse.streaming.stores import TopProducts


def get_query_plan(df):
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_shuffles(plans, *column_names):
    """Count the shuffles whose input includes all the given columns."""
    exchanges = re.findall(r"\) Exchange\nInput .*", "".join(plans))
    return sum(
        all(re.search(rf"\b{name}#", exchange) for name in column_names)
        for exchange in exchanges
    )


@pytest.fixture
def written(spark, monkeypatch):
    """Capture the query plan of every DataFrame written during the test."""
    df_class = type(spark.range(0))
    plans = []
    lock = Lock()
    original_write = df_class.write.fget

    def capture_write(df):
        with lock:
            plans.append(get_query_plan(df))
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(capture_write))
    return plans


def test_compaction_uses_one_task_per_output_file(spark, warehouse):
    df = spark.range(30).withColumn(
        "day", date_add(lit(DAY), (col("id") % 10).cast("int"))
    )
    table = DayPartitionedTable(warehouse.root / "crumbs", df.schema, "day")
    table.append(df.repartitionById(3, (col("id") / 10).cast("int")), grouped=True)
    repairs.compact(table, rows_per_file=2)
    assert (
        len({file.name.split("-")[1] for file in list_data_files(table.folder.path)})
        == 20
    )
    assert_rows_equal(table.read(), collect_tuples(df))


def test_day_partitioner_counts_hot_keys_and_null_dates_exactly(spark):
    key = least("id", lit(30_000))
    df = spark.range(90_000).select(
        key.alias("key"), when(key % 3 == 0, lit(DAY)).alias("day")
    )
    counts_df = DayPartitioner(df, col("day"), ["key"]).counted(df)
    assert_rows_equal(
        counts_df.groupBy(col("count").alias("copies")).count(),
        [(1, 30_000), (60_000, 1)],
    )


def test_day_partitioner_scales_partitions_with_existing_keys_for_small_input(spark):
    existing_df, incoming_df = (
        spark.range(*bounds).withColumn("day", lit(DAY))
        for bounds in ([50_000], [49_999, 50_001])
    )
    new_df = DayPartitioner(incoming_df, col("day"), ["id"]).distinct(
        incoming_df, existing_df
    )
    assert_rows_equal(new_df, [(50_000, DAY)])
    assert new_df.rdd.getNumPartitions() == 5


def test_recommendations_do_not_shuffle_factors_by_customer_id(shop, written):
    recommendations_df = recommend_products(shop().transactions, NEXT_DAY)
    assert_rows_equal(
        recommendations_df.select("customer_id", "product_id"), [("C1", "unknown")]
    )
    assert count_shuffles(written, "customer_id", "sum") == 0


def test_pagerank_does_not_shuffle_small_basket_memberships(spark, written):
    baskets = Baskets.of(
        spark.range(6).selectExpr("id div 3 AS visit", "id"), ["visit"], "id"
    )
    assert count_shuffles(written, "visit") == 1
    assert_rows_equal(
        compute_item_centrality(baskets, iterations=4, damping=0.85),
        [(item, 2, 1 / 6) for item in range(6)],
    )
    assert count_shuffles(written[-1:], "basket") == 0


def test_oversized_basket_gets_a_distinct_id(spark):
    baskets = Baskets.of(
        spark.range(50_002).selectExpr("least(id, 2) AS visit", "id % 40000 AS id"),
        ["visit"],
        "id",
    )
    assert_rows_equal(baskets.sizes.select("size"), [(1,), (1,), (40_000,)])
    assert_rows_equal(
        baskets.members.groupBy("basket").count(), collect_tuples(baskets.sizes)
    )


def test_load_repartitions_unclustered_rows_by_day(spark, warehouse):
    df = materialize(spark.range(0, 800, 1, 8).withColumn("day", lit(DAY)), "scattered")
    table = DayPartitionedTable(warehouse.root / "days", df.schema, "day")
    table.load(df)
    assert len(list_data_files(table.folder.path)) == 1


def test_sales_cube_scales_customer_partitions_with_sales_volume(spark, shop):
    data = shop()

    def get_partition_count(num_sales):
        transactions_df = data.transactions.limit(1).crossJoin(spark.range(num_sales))
        plan = get_query_plan(build_sales_cube(transactions_df, data.products))
        return int(re.search(r"hashpartitioning\(customer_id#\d+, (\d+)\)", plan)[1])

    assert (get_partition_count(1_000_000), get_partition_count(10_000_000)) == (
        10,
        100,
    )


def test_streamed_purchases_and_matches_are_each_shuffled_once(
    shop, warehouse, written
):
    data, job = shop(), SignupPurchases(warehouse)
    feeds = [ReplayFeed(df, lit(1)) for df in (data.customers, data.transactions)]
    replay(lambda: job.follow(*(feed.stream for feed in feeds)), *feeds)
    assert not job.matches.read().isEmpty()
    assert count_shuffles(written, "transaction_id") == 2


def test_erasure_rewrites_partitions_without_shuffle(shop, warehouse, written):
    data = shop()
    staging = warehouse.staging(TRANSACTIONS)
    staging.append(data.transactions)
    written.clear()
    privacy.erase_customers(warehouse, data.customers.filter("customer_id = 'C1'"))
    assert_rows_equal(
        warehouse.read(TRANSACTIONS),
        collect_tuples(data.read(TRANSACTIONS).replace("C1", None, "customer_id")),
    )
    assert count_shuffles(written, "transaction_id") == 0


def test_sales_batch_shuffles_stored_totals_once(shop, warehouse, written):
    data = shop()
    (_, sales_df), *_ = customer_tables.batch_sales_by_week(
        data.transactions, data.products
    )
    totals_df = customer_tables.merge_customer_totals(
        [("first", sales_df), ("second", sales_df)], warehouse
    )
    assert totals_df.agg(F.sum("sale_count")).first()[0] == 2 * sales_df.count()
    assert count_shuffles(written[-1:]) == 2


def test_export_deduplicates_and_partitions_by_day_in_one_shuffle(spark, shop, written):
    duplicate = make_transaction(8, "C1", "P1", "S1", 1, "2025-07-21 15:00:00")
    exported_df = dashboard_sales_export(
        spark, shop(raw_transactions=[duplicate, duplicate]).path
    )
    assert (
        exported_df.filter("transaction_id = 'T8'").count(),
        count_shuffles(written, "transaction_id"),
    ) == (1, 1)


def test_top_products_checks_for_unprocessed_transactions_once_per_batch(
    shop, warehouse, written
):
    data = shop()
    feed = ReplayFeed(data.transactions, lit(1))
    top_products = TopProducts(warehouse, data.products)
    replay(lambda: top_products.follow(feed.stream), feed)
    assert not top_products.leaders.read().isEmpty()
    assert count_shuffles(written, "transaction_id") == 1


def test_late_product_fact_loads_known_product_sales_without_shuffle(
    shop, warehouse, written
):
    job = LateProductFact(warehouse)
    job.process(shop(), [DAY, NEXT_DAY])
    assert (job.fact.read().count(), count_shuffles(written, "transaction_id")) == (
        6,
        0,
    )


def test_initial_session_write_skips_change_detection(shop, warehouse, written):
    feed = ReplayFeed(shop().transactions, lit(1))
    sessions = Sessions(warehouse)
    replay(lambda: sessions.follow(feed.stream), feed)
    assert not sessions.table.read().isEmpty()
    assert count_shuffles(written, "ended_at", "max") == 0


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_only_partitions_with_exact_duplicates_are_rewritten_in_one_shuffle(
    shop, warehouse, written, monkeypatch, hashes_collide
):
    duplicate = make_transaction(8, "C1", "P1", "S1", 1, "2025-07-22 15:00:00")
    data = shop(raw_transactions=[duplicate, duplicate])
    staging = warehouse.staging(TRANSACTIONS)
    staging.append(data.transactions)
    written.clear()
    if hashes_collide:
        monkeypatch.setattr(F, "xxhash64", lambda *_: lit(7).cast("long"))
    assert repairs.remove_repeats(staging) == [NEXT_DAY]
    assert_rows_equal(
        warehouse.read(TRANSACTIONS), collect_tuples(data.read(TRANSACTIONS).distinct())
    )
    assert (
        count_shuffles([plan for plan in written if "transaction_id" in plan][-1:]) == 1
    )


def test_streamed_transactions_are_staged_in_one_shuffle(shop, warehouse, written):
    feed = ReplayFeed(shop().transactions, lit(1))
    replay(lambda: stage_transactions(feed.stream, warehouse), feed)
    assert warehouse.read(TRANSACTIONS).count() == 7
    assert count_shuffles([plan for plan in written if "staged_at" in plan]) == 1


def test_dormant_customer_erasure_does_not_shuffle_full_transaction_rows(
    spark, shop, written
):
    staged_df = dormant_customer_erasure(
        spark, shop().path, logical_date=DAY.replace(year=2026)
    )
    assert_rows_equal(
        staged_df.select("customer_id", "name"), [("C1", None), ("C2", None)]
    )
    assert count_shuffles(written, "transaction_id") == 0


def test_backfill_avoids_full_transaction_shuffle_and_lands_uncompressed_csv(
    shop, warehouse, written
):
    backfill(shop(), warehouse, NEXT_DAY, NEXT_DAY)
    assert count_shuffles(written, "transaction_id") == 0
    for table, suffix in (
        (warehouse.fact, ".zstd.parquet"),
        (warehouse.landing(TRANSACTIONS), ".csv"),
    ):
        assert [
            file.name.endswith(suffix) for file in list_data_files(table.folder.path)
        ] == [True]


@pytest.fixture
def wide_shop(shop):
    """Return shop data with 40 extra products, each sold once on the first day and repriced on the second."""
    prices = (("1.00", "2025-07-21 08:00:00"), ("2.00", "2025-07-22 08:00:00"))
    product_numbers = range(10, 50)
    return shop(
        raw_products=[
            (f"P{n}", "Soap", "home", price, 5, valid_from)
            for n in product_numbers
            for price, valid_from in prices
        ],
        raw_transactions=[
            make_transaction(n, "C1", f"P{n}", "S1", 1, "2025-07-21 15:00:00")
            for n in product_numbers
        ],
    )


@pytest.mark.parametrize("hot_rows", [0, 40_000])
def test_day_partitioner_join_handles_duplicate_null_and_hot_keys(spark, hot_rows):
    key = least("id", lit(30_000))
    day = when(key % 3 == 0, lit(DAY))
    item = nullif(col("id") % 50, lit(7))
    df = spark.range(30_000 + hot_rows).withColumns(
        {"key": key, "day": day, "item": item, "bulk": xxhash64("id")}
    )
    lookup_df = spark.range(60).select(
        nullif(col("id") % 40, lit(9)).alias("item"), (col("id") > 45).alias("tag")
    )
    with as_if_large(spark):
        joined_df = materialize(
            DayPartitioner(df, col("day"), ["key"]).join(df, lookup_df, ["item"]),
            "joined",
        )
    assert_rows_equal(joined_df, collect_tuples(df.join(lookup_df, "item")))
    assert (
        max(
            row_count
            for _, row_count in joined_df.groupBy("_metadata.file_name")
            .count()
            .collect()
        )
        < 12_000
    )


def test_dormant_customer_erasure_with_large_catalogue_shuffles_transactions_once(
    spark, wide_shop, written
):
    with as_if_large(spark):
        staged_df = dormant_customer_erasure(
            spark, wide_shop.path, logical_date=DAY.replace(year=2026)
        )
    assert_rows_equal(
        staged_df.select("customer_id", "name", "email"),
        [("C1", None, None), ("C2", None, None)],
    )
    assert count_shuffles(written, "transaction_id") == 1


def test_fact_rebuild_with_large_catalogue_shuffles_transactions_once(
    spark, wide_shop, warehouse, written
):
    with as_if_large(spark):
        repairs.rebuild_fact(wide_shop.transactions, wide_shop.products, warehouse)
    assert (
        warehouse.fact.read().count(),
        len(list_data_files(warehouse.fact.folder.path)),
    ) == (86, 2)
    assert count_shuffles(written, "transaction_id") == 1


def test_bulk_customer_redaction_joins_affected_partitions_once(
    spark, shop, warehouse, written, monkeypatch
):
    data, layout_checks = shop(), []
    warehouse.staging(CUSTOMERS).append(data.customers)
    monkeypatch.setattr(
        DayPartitionedTable, "is_grouped", lambda _, df: layout_checks.append(df)
    )
    with as_if_large(spark):
        privacy.redact_customers(warehouse, data.customers.filter("customer_id = 'C2'"))
    assert_rows_equal(
        warehouse.read(CUSTOMERS).drop("created_at"),
        [("C1", "Ani", "ani@mail.test"), ("C2", None, None)],
    )
    assert (count_shuffles(written, "created_at", "erased_id"), len(layout_checks)) == (
        1,
        0,
    )


def test_large_backfill_shuffles_transactions_once_and_does_not_shuffle_customers(
    spark, wide_shop, warehouse, written
):
    with as_if_large(spark):
        backfill(wide_shop, warehouse, NEXT_DAY, NEXT_DAY + ONE_DAY)
    daily_totals_df = (
        warehouse.fact.read()
        .groupBy("created_date")
        .agg(count("*"), F.sum("total_amount"))
    )
    assert_rows_equal(daily_totals_df, [(DAY, 45, 87.5), (NEXT_DAY, 1, 50.0)])
    assert len(list_data_files(warehouse.fact.folder.path)) == 2
    assert (
        count_shuffles(written, "transaction_id"),
        count_shuffles(written, "email"),
    ) == (1, 0)


@pytest.fixture
def counted_files(spark, monkeypatch):
    """Capture the files scanned during the test only to measure row distribution across Spark partitions."""
    df_class, paths = type(spark.range(0)), []
    original_collect = df_class.collect

    def capture_collect(df):
        if "SPARK_PARTITION_ID" in df._jdf.queryExecution().analyzed().toString():
            paths.extend(df.inputFiles())
        return original_collect(df)

    monkeypatch.setattr(df_class, "collect", capture_collect)
    return paths


@pytest.fixture
def odd_shop(shop):
    """Return shop data with a duplicate sale, one with only an ID and timestamps, and one with a null event time."""
    duplicate = make_transaction(8, "C2", "P1", "S1", 1, "2025-07-21 15:00:00")
    null_fields_row = ("T9", *[None] * 6, "2025-07-21 16:00:00", "2025-07-21 16:00:00")
    undated_row = (
        *make_transaction(10, "C2", "P1", "S1", 1, None)[:-1],
        "2025-07-21 17:00:00",
    )
    return shop(raw_transactions=[duplicate, duplicate, null_fields_row, undated_row])


def test_erasure_rewrites_each_table_without_layout_check(
    odd_shop, warehouse, counted_files
):
    staging = warehouse.staging(TRANSACTIONS)
    staging.append(odd_shop.transactions)
    Transform(
        odd_shop, warehouse, dimensions=[DIM_CUSTOMERS], marts=[CUSTOMER_AVG]
    ).run([DAY, NEXT_DAY])
    counted_files.clear()
    privacy.erase_customers(
        warehouse, odd_shop.transactions.filter("customer_id IS DISTINCT FROM 'C1'")
    )
    assert_rows_equal(
        warehouse.read(TRANSACTIONS),
        collect_tuples(odd_shop.read(TRANSACTIONS).replace("C2", None, "customer_id")),
    )
    assert_rows_equal(
        warehouse.mart(CUSTOMER_AVG).read([DAY]),
        [("C1", "Ani", DAY, 35 / 3), (None, None, DAY, 8.125)],
    )
    assert (len(list_data_files(staging.folder.path)), counted_files) == (3, [])


def test_erasure_counts_remaining_rows_in_one_scan_per_table(spark, shop):
    # Synthetic test records, some of them malformed.
    csv_lines = {
        "customers": ["C1,Ani", '"C2","Budi', ""],
        "transactions": ["T1,C1", "T1,C1", "T2,C2"],
        "stores": ["C1"],
    }
    records = [
        (f"staging/{table}/a.csv", n, line)
        for table in csv_lines
        for n, line in enumerate(csv_lines[table], 2)
    ]
    remaining_df = customer_erasure(
        spark,
        shop(
            landing_records=[(n, *row) for n, row in enumerate(records)],
            erasure_requests=[(1, "C2", None)],
        ).path,
    )
    assert len(re.findall(r"\) Scan parquet", get_query_plan(remaining_df))) == 6
    assert_rows_equal(
        remaining_df,
        [("C1", 1, 2, 1, 4, 1, 4, 2, 35 / 3 + 50), (None, 1, 1, 0, 3, 0, 2, 1, 6.25)],
    )


def test_batch_spanning_existing_and_new_partitions_computes_each_session_once(
    spark, odd_shop, warehouse, monkeypatch
):
    sessions = Sessions(warehouse)
    evaluation_count = spark.sparkContext.accumulator(0)
    captured_dfs = []
    count_evaluation = udf(
        lambda _: evaluation_count.add(1) is None, "boolean"
    ).asNondeterministic()

    def capture_combine(stored_df, partial_sessions_df):
        captured_dfs.extend(
            [
                stored_df,
                Sessions.combine(sessions, stored_df, partial_sessions_df).filter(
                    count_evaluation("ended_at")
                ),
            ]
        )
        return captured_dfs[-1]

    monkeypatch.setattr(sessions, "combine", capture_combine)
    feed = ReplayFeed(
        odd_shop.transactions, (col("transaction_id") != "T2").cast("int")
    )
    replay(lambda: sessions.follow(feed.stream), feed)
    sessions_df = sessions.table.read().select(
        "customer_id", "store_id", "transaction_count", "units"
    )
    expected_keys = [
        ("C1", "S1"),
        ("C1", "S1"),
        ("C1", "unknown"),
        ("C2", "S1"),
        ("C2", "S2"),
        ("C2", "S2"),
    ]
    expected_metrics = [(1, 2), (2, 9), (1, 2), (1, 1), (2, 4), (1, 1)]
    assert_rows_equal(
        sessions_df,
        [
            (*key, *metrics)
            for key, metrics in zip(expected_keys, expected_metrics, strict=True)
        ],
    )
    assert evaluation_count.value == 1 + 6
    assert not any(df.storageLevel.useMemory for df in captured_dfs)


def test_batch_is_marked_processed_without_layout_check(
    odd_shop, warehouse, counted_files
):
    duplicated_df = odd_shop.transactions.withColumn(
        "number", explode(array(lit(1), lit(2)))
    )
    feed = ReplayFeed(duplicated_df, col("number"))
    sessions = Sessions(warehouse)
    replay(lambda: sessions.follow(feed.stream), feed)
    assert_rows_equal(
        sessions.table.read().agg(count("*"), F.sum("transaction_count")), [(6, 8)]
    )
    assert counted_files == []
