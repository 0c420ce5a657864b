"""Tests that streaming jobs produce the same tables regardless of arrival order or point of failure."""

from __future__ import annotations

import threading
from datetime import timedelta
from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tests.corner_shop import make_transaction
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    make_df,
    collect_tuples,
)
from tillhouse.plans.sales import get_current_products
from tillhouse.schemas import TRANSACTIONS
from tillhouse.sources.inputs import DELIVERED_TRANSACTIONS_SCHEMA
from tillhouse.sources.tables import DayPartitionedTable
from tillhouse.streaming import ingest, monitor, queries
from tillhouse.streaming.customers import Sessions
from tillhouse.streaming.feeds import ReplayFeed, replay
from tillhouse.streaming.stores import StoreSales, StoreTraffic, TopProducts

ORDER_INDEPENDENT_QUERIES = [
    queries.stream_staging_ingest,
    queries.stream_fact_transactions,
    queries.stream_store_marts,
    queries.stream_top_product,
    queries.stream_store_traffic,
    queries.stream_customer_sessions,
    queries.stream_signup_purchases,
    queries.stream_landing_files,
    queries.stream_product_offers,
    queries.stream_feed_health,
]


def make_feed(spark, *batches):
    """Build a replay feed with one batch per list of transactions."""
    rows = [(*row, batch_id) for batch_id, batch in enumerate(batches) for row in batch]
    return ReplayFeed(
        make_df(spark, f"{DELIVERED_TRANSACTIONS_SCHEMA.toDDL()}, number int", rows),
        col("number"),
    )


@pytest.fixture
def crash_after_second_batch(monkeypatch):
    """Fail each job once between writing its second batch and committing the checkpoint, then restart it."""
    original_foreach_batch = DataStreamWriter.foreachBatch
    attempt = threading.local()

    def foreach_batch_with_crash(writer, write_batch):
        is_first_attempt = attempt.number == 1

        def write_and_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id == 1 and is_first_attempt:
                raise OSError("power cut")

        return original_foreach_batch(writer, write_and_crash)

    def replay_with_restart(build_writer, *feeds):
        attempt.number = 1
        try:
            replay(build_writer, *feeds)
        except StreamingQueryException as error:
            assert "power cut" in str(error)
            attempt.number = 2
            build_writer().trigger(availableNow=True).start().awaitTermination()
            replay(build_writer, *feeds)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_crash)
    monkeypatch.setattr(queries, "replay", replay_with_restart)


@pytest.mark.usefixtures("crash_after_second_batch")
def test_state_store_is_consistent_after_batch_retry(spark, data_dirs):
    query = queries.stream_product_offers
    assert_matches_sql(query(spark, data_dirs["small"]), query, data_dirs["small"])


@pytest.mark.parametrize(
    ("job", "write"), [(StoreSales, 0), (StoreSales, 1), (TopProducts, 1)]
)
@pytest.mark.parametrize("is_written", [False, True])
def test_mid_batch_crash_preserves_exactly_once_results(
    spark, shop, warehouse, monkeypatch, job, write, is_written
):
    first, second = (
        make_transaction(n, "C1", "P1", "S1", n, "2025-07-21 10:00:00") for n in (1, 2)
    )
    feed = make_feed(spark, [first], [first, second], [second])
    streaming_job = job(warehouse, get_current_products(shop().products))
    feed.deliver_next()
    streaming_job.follow(feed.stream).trigger(
        availableNow=True
    ).start().awaitTermination()
    original_append = DayPartitionedTable.append
    write_counter = count()

    def append_with_crash(*args):
        should_fail = next(write_counter) == write
        if is_written or not should_fail:
            original_append(*args)
        if should_fail:
            raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(DayPartitionedTable, "append", append_with_crash)
        replay(lambda: streaming_job.follow(feed.stream), feed)
    replay(lambda: streaming_job.follow(feed.stream), feed)
    if job is StoreSales:
        assert_rows_equal(
            streaming_job.table.read().select("revenue", "sale_count"), [(30, 2)]
        )
    else:
        assert_rows_equal(
            streaming_job.leaders.read().select("product_id", "total_terjual"),
            [("P1", 3)],
        )


def test_single_late_event_writes_one_row_per_table(spark, shop, warehouse):
    on_time_rows = [
        make_transaction(
            n, f"C{n}", f"P{n % 2 + 1}", f"S{n % 5}", 1, "2025-07-21 10:00:00"
        )
        for n in range(20)
    ]
    late_row = make_transaction(20, "C0", "P1", "S0", 1, "2025-07-21 09:50:00")
    top_products = TopProducts(warehouse, shop().products)
    sessions = Sessions(warehouse)
    for job in (top_products, sessions):
        feed = make_feed(spark, on_time_rows, [late_row])
        replay(partial(job.follow, feed.stream), feed)
    for table in (top_products.table, top_products.leaders, sessions.table):
        assert collect_tuples(
            table.log.read().filter("change_no = 1").select("store_id")
        ) == [("S0",)]


def test_late_event_extends_session_ending_days_later(spark, warehouse):
    times = [
        at("2025-07-21 12:00") + timedelta(minutes=30 * step) for step in range(200)
    ]
    late_row, *on_time_rows = (
        make_transaction(n, "C1", "P1", "S1", 1, time) for n, time in enumerate(times)
    )
    feed = make_feed(spark, on_time_rows, [late_row])
    sessions = Sessions(warehouse)
    replay(lambda: sessions.follow(feed.stream), feed)
    assert_rows_equal(
        sessions.table.read().drop("date"),
        [("C1", "S1", times[0], times[-1], 200, 200)],
    )


def test_feed_monitor_reports_store_with_late_file(spark, warehouse):
    on_time_rows = [
        make_transaction(n, "C1", "P1", "S1", 1, f"2025-07-23 {hour}:05")
        for n, hour in enumerate((10, 10, 20))
    ]
    late_row = (
        *make_transaction(3, "C1", None, "S2", 1, "2025-07-21 09:00")[:-1],
        "2025-07-23 10:30",
    )
    feed = make_feed(spark, on_time_rows, [late_row])
    replay(lambda: monitor.watch_feed(feed.stream, warehouse), feed)
    health_df = (
        monitor.get_feed_health_table(warehouse)
        .read()
        .withColumn("hour_start", F.hour("hour_start"))
        .drop("date")
    )
    assert_rows_equal(
        health_df, [("S1", 10, 2, 0, 0), ("S1", 20, 1, 0, 0), ("S2", 10, 1, 1, 1)]
    )


def test_outlier_does_not_skew_remaining_rows_into_one_batch(spark):
    feed = ReplayFeed.in_order_of(
        spark.range(90).union(spark.range(10**9, 10**9 + 1)), col("id")
    )
    assert [feed.deliver_next() for _ in range(4)] == [True, True, True, False]


def test_late_event_merges_two_sessions_across_midnight(spark, warehouse):
    times = ["2025-07-21 23:20:00", "2025-07-22 00:20:00", "2025-07-21 23:50:00"]
    before_midnight, after_midnight, late_row = (
        make_transaction(n, "C1", "P1", "S1", 1, time) for n, time in enumerate(times)
    )
    feed = make_feed(spark, [before_midnight, after_midnight], [late_row])
    sessions = Sessions(warehouse)
    replay(lambda: sessions.follow(feed.stream), feed)
    assert_rows_equal(
        sessions.table.read().drop("date"),
        [("C1", "S1", at(times[0]), at(times[1]), 3, 3)],
    )


def test_product_return_changes_top_product(spark, shop, warehouse):
    line_items = [(1, "P1", 5), (2, "P2", 3), (3, "P1", -4)]
    coffee_sale, tea_sale, coffee_return = (
        make_transaction(n, "C1", product, "S1", units, "2025-07-21 10:00")
        for n, product, units in line_items
    )
    feed = make_feed(spark, [coffee_sale, tea_sale], [coffee_return])
    top_products = TopProducts(warehouse, shop().products)
    replay(lambda: top_products.follow(feed.stream), feed)
    assert_rows_equal(
        top_products.leaders.read().select("product_id", "total_terjual"), [("P2", 3)]
    )


def test_events_over_one_day_late_are_quarantined_once(spark, warehouse):
    arrival_times = ["2025-07-22 10:00:00", "2025-07-22 10:00:00.000001"]
    at_cutoff, past_cutoff = (
        (*make_transaction(n, "C1", "P1", "S1", 1, "2025-07-21 10:00")[:-1], time)
        for n, time in enumerate(arrival_times)
    )
    feed = make_feed(spark, [at_cutoff, past_cutoff], [past_cutoff])
    traffic = StoreTraffic(warehouse)
    replay(lambda: traffic.follow(feed.stream), feed)
    assert collect_tuples(traffic.too_late.read().select("transaction_id")) == [("T1",)]
    assert_rows_equal(
        traffic.table.read().select(F.hour("window_start"), "transaction_count"),
        [(8, 1), (9, 1), (10, 1)],
    )


def test_undated_events_are_quarantined_once(spark, warehouse):
    undated_row = (
        *make_transaction(1, "C1", "P1", "S1", 1, None)[:-1],
        "2025-07-21 10:00:00",
    )
    feed = make_feed(spark, [undated_row, undated_row], [undated_row])
    replay(lambda: ingest.stage_transactions(feed.stream, warehouse), feed)
    assert ingest.get_undated_transactions_table(warehouse).read().count() == 1
    assert warehouse.read(TRANSACTIONS).isEmpty()
