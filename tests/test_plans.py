"""Tests for the physical plans of core queries: predicate pushdown, column pruning and pre-shuffle row reduction."""

from __future__ import annotations

import re

import pytest

from tests.corner_shop import DAY
from tests.helpers import as_if_large, get_executed_plan
from tillhouse.plans.fact import compute_staged_measures
from tillhouse.plans.marts import store_figures, store_leaders
from tillhouse.quality.keys import find_orphan_keys
from tillhouse.reports.dashboard import denormalize_sales
from tillhouse.schemas import TRANSACTIONS
from tillhouse.sources.inputs import DataFolder


@pytest.fixture
def data(spark, data_dirs):
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    yield DataFolder(spark, data_dirs["small"])
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_date_filter_is_pushed_down_to_scan(data):
    pushed_filters = re.search(
        r"PushedFilters: \[(.*?)\]", get_executed_plan(data.read(TRANSACTIONS, [DAY]))
    )[1]
    assert "GreaterThanOrEqual(created_at,2025-07-21T00:00)" in pushed_filters
    assert "LessThan(created_at,2025-07-22T00:00)" in pushed_filters


def test_store_figures_prunes_unused_columns(data):
    plan = get_executed_plan(
        store_figures(compute_staged_measures(data.transactions, data.products))
    )
    assert not re.search("transaction_id|customer_id|product_name", plan)


def test_store_leaders_applies_window_group_limit_before_shuffle(data):
    plan = get_executed_plan(
        store_leaders(compute_staged_measures(data.transactions, data.products))
    )
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_orphan_check_scans_transactions_once_for_all_foreign_keys(data):
    assert (
        get_executed_plan(find_orphan_keys(data.raw_tables())).count("raw_transactions")
        == 1
    )


def test_joins_respect_session_broadcast_threshold(spark, data):
    with as_if_large(spark):
        sales_df = denormalize_sales(
            data.transactions,
            data.products,
            data.stores,
            data.employees,
            data.customers,
        )
        assert not re.search("Broadcast|Cartesian", get_executed_plan(sales_df))
