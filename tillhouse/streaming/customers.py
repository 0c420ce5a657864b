"""Streaming jobs for customer behaviour: shopping sessions and post-signup purchases."""

from __future__ import annotations

from contextlib import ExitStack
from datetime import date
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_add,
    explode,
    floor,
    hour,
    minute,
    unix_date,
)
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.dates import ONE_DAY, day_of, interval_literal, day_start
from tillhouse.operators.days import get_distinct_days
from tillhouse.operators.joins import skew_join
from tillhouse.plans.sales import filter_not_null
from tillhouse.schemas import TIMESTAMP_NTZ, STRING, LONG, columns
from tillhouse.session import cached, run_in_parallel, materialized
from tillhouse.sources.keyed import KeyedTable
from tillhouse.sources.tables import DayPartitionedTable
from tillhouse.streaming.sinks import IncrementalSummaryTable, build_checkpointed_writer
from tillhouse.warehouse import STATE_DIR, Warehouse

SESSION_GAP_MINUTES = 30

_SESSION_KEYS = ["customer_id", "store_id"]


class Sessions(IncrementalSummaryTable):
    """Sessionizes transactions per customer and store. A gap of more than 30 minutes starts a new session.

    Each new transaction becomes a single-event session that is merged with the existing ones, so a late row can
    bridge two sessions. Only the customers in the batch are merged. Sessions are partitioned by end date.
    """

    scope = _SESSION_KEYS

    def __init__(self, warehouse: Warehouse) -> None:
        schema = columns(
            customer_id=STRING,
            store_id=STRING,
            started_at=TIMESTAMP_NTZ,
            ended_at=TIMESTAMP_NTZ,
            transaction_count=LONG,
            units=LONG,
        )
        table = DayPartitionedTable(
            warehouse.root / "live_sessions", schema, "date", "ended_at"
        )
        super().__init__(warehouse, KeyedTable(table, [*_SESSION_KEYS, "ended_at"]))

    def follow(self, transactions: DataFrame) -> DataStreamWriter:
        return self.writer(transactions, required=_SESSION_KEYS, optional=["quantity"])

    def touched_days(self, days: list[date]) -> list[date]:
        """Return ``days``, their adjacent days, and the end date of any longer session that extends back to them.

        The long-session predicate is pushed down to the scan, so only the footer is read for files with no match.
        """
        nearby_days = {day + offset * ONE_DAY for day in days for offset in (-1, 0, 1)}
        later_days = [
            day
            for day in self.table.log.stored_days()
            if day > min(days) and day not in nearby_days
        ]
        long_sessions = [
            self.table.log.read(list(day_group)).filter(
                col("started_at") <= day_start(day + ONE_DAY) + _session_gap()
            )
            for day, day_group in groupby(
                later_days,
                lambda later_day: max(day for day in days if day < later_day),
            )
        ]
        return sorted(
            nearby_days.union(
                get_distinct_days(reduce(DataFrame.union, long_sessions), "date")
                if long_sessions
                else []
            )
        )

    def parts(self, new_transactions: DataFrame) -> DataFrame:
        return new_transactions.selectExpr(
            *_SESSION_KEYS,
            "created_at AS started_at",
            "created_at AS ended_at",
            "1L AS transaction_count",
            "zeroifnull(quantity) AS units",
        )

    def combine(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        # Partial sessions that start in the same gap-sized time bucket belong to one session. Pre-aggregating them
        # limits the window input to 48 rows per store and day, even for the heavily skewed walk-in account.
        hour_start_minutes = (
            unix_date(day_of("started_at")).cast("long") * 1440
            + hour("started_at") * 60
        )
        time_bucket = floor(
            (hour_start_minutes + minute("started_at")) / SESSION_GAP_MINUTES
        )
        partial_sessions = _merge_sessions(
            existing_df.drop("date")
            .unionByName(updates_df)
            .withColumn("piece", time_bucket)
        )
        window_spec = Window.partitionBy(*_SESSION_KEYS).orderBy("started_at")
        max_previous_end = F.max("ended_at").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged_df = partial_sessions.withColumn(
            "is_new", col("started_at") > max_previous_end + _session_gap()
        )
        return _merge_sessions(
            flagged_df.withColumn("piece", count_if("is_new").over(window_spec))
        )

    def merge(self, batch_name: str, updates_df: DataFrame, days: list[date]) -> None:
        """Merge a batch. If partitions exist, old and new sessions are each read twice, so cache them, not ``updates_df``."""
        with ExitStack() as cache_stack:

            def combine_and_cache(
                existing_df: DataFrame, incoming_df: DataFrame
            ) -> DataFrame:
                existing_df = cache_stack.enter_context(cached(existing_df))
                return cache_stack.enter_context(
                    cached(self.combine(existing_df, incoming_df))
                )

            combine_fn = (
                combine_and_cache if self.table.log.stored_days(days) else self.combine
            )
            self.table.merge(
                batch_name, updates_df, combine_fn, self.scope, days, unique=True
            )


def _session_gap() -> Column:
    return interval_literal(minutes=SESSION_GAP_MINUTES)


def _merge_sessions(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy(*_SESSION_KEYS, "piece").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("transaction_count").alias("transaction_count"),
        F.sum("units").alias("units"),
    )


class SignupPurchases:
    """Joins purchases to the signups and account edits in the preceding 24 hours.

    Either stream can be arbitrarily late, so both are persisted in day-partitioned state tables. Each batch is
    joined to the neighbouring partitions of the other side, and every append skips rows that already exist.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        event_schema = columns(customer_id=STRING, account_at=TIMESTAMP_NTZ)
        purchase_schema = columns(
            transaction_id=STRING,
            bought_at=TIMESTAMP_NTZ,
            store_id=STRING,
            quantity=LONG,
        )
        self.warehouse = warehouse
        self.matches = DayPartitionedTable(
            warehouse.root / "signup_purchases",
            columns(event_schema, purchase_schema),
            "date",
            "bought_at",
        )
        state_dir = self.matches.folder / STATE_DIR
        self._events = DayPartitionedTable(
            state_dir / "events", event_schema, "date", "account_at"
        )
        self._purchases = DayPartitionedTable(
            state_dir / "purchases",
            columns(purchase_schema, customer_id=STRING),
            "date",
            "bought_at",
        )

    def follow(self, customers: DataFrame, transactions: DataFrame) -> DataStreamWriter:
        events = filter_not_null(customers, "created_at").selectExpr(
            "customer_id", "created_at AS account_at"
        )
        purchases = filter_not_null(
            transactions, "customer_id", "created_at"
        ).selectExpr(
            "customer_id",
            "transaction_id",
            "created_at AS bought_at",
            "store_id",
            "quantity",
        )
        combined_stream = events.unionByName(purchases, allowMissingColumns=True)
        return build_checkpointed_writer(
            combined_stream, self.warehouse, self.matches.folder.name
        ).foreachBatch(self._add)

    def _add(self, batch_df: DataFrame, _: int) -> None:
        events = filter_not_null(batch_df, "account_at").select(
            "customer_id", "account_at"
        )
        purchases = filter_not_null(batch_df, "bought_at").drop("account_at")
        event_days = get_distinct_days(
            filter_not_null(batch_df, "account_at"), day_of("account_at")
        )
        purchase_days = get_distinct_days(
            filter_not_null(batch_df, "bought_at"), day_of("bought_at")
        )
        existing_events = self._events.read(
            {*purchase_days, *(day - ONE_DAY for day in purchase_days)}
        ).drop("date")
        existing_purchases = self._purchases.read(
            {*event_days, *(day + ONE_DAY for day in event_days)}
        ).drop("date")
        joined_df = _join_within_one_day(
            purchases, events.unionByName(existing_events).distinct()
        )
        joined_df = joined_df.unionByName(
            _join_within_one_day(existing_purchases, events.distinct())
        )

        def append_matches() -> None:
            with materialized(joined_df, "matches") as matches:
                self.matches.append_distinct(matches, ["transaction_id", "account_at"])

        write_tasks = [
            append_matches,
            lambda: self._events.append_distinct(events, ["customer_id", "account_at"]),
            lambda: self._purchases.append_distinct(purchases, ["transaction_id"]),
        ]
        run_in_parallel(self.warehouse.spark, write_tasks)


def _join_within_one_day(purchases: DataFrame, events: DataFrame) -> DataFrame:
    """Range join keyed on customer and date, so each purchase is compared with only two days of its customer's events."""
    candidate_days = array(day_of("account_at"), date_add(day_of("account_at"), 1))
    account_at = col("account_at")
    bought_at = col("bought_at")
    is_within_24h = (account_at <= bought_at) & (
        bought_at < account_at + interval_literal(hours=24)
    )
    return skew_join(
        purchases.withColumn("date", day_of("bought_at")),
        events.withColumn("date", explode(candidate_days)),
        ["customer_id", "date"],
        condition=is_within_24h,
    )
