"""Compare sketch estimates with exact results on edge-case data and on data large enough to saturate the sketches."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import pytest

from tests.helpers import open_duckdb, collect_tuples, write_data_folder
from tillhouse.plain_sql import expand_shared_sql
from tillhouse.sketches import queries
from tillhouse.sketches.sales import summarize_daily_best_sellers
from tillhouse.sources.inputs import DataFolder


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    """Generate data for four stores with tens of thousands of customers each and a long tail of products."""
    rng = random.Random(3)

    def generate_transaction(index):
        store = rng.choice([0, 0, 1, 2, 3])
        timestamp = datetime(2025, 7, 25) + timedelta(days=rng.uniform(0, 12))
        customer = rng.randrange(store * 15_000, store * 15_000 + 40_000)
        product = int(5000 ** rng.random())
        return (
            f"T{index}",
            f"C{customer}",
            f"P{product}",
            None,
            f"S{store}",
            rng.randint(-1, 5),
            None,
            timestamp,
            timestamp,
        )

    products = [
        {"product_id": f"P{index}", "price": f"{rng.uniform(1, 200):.2f}"}
        for index in range(5000)
    ]
    rows = [generate_transaction(index) for index in range(120_000)]
    folder = tmp_path_factory.mktemp("crowded")
    return write_data_folder(
        folder, raw_transactions=rows + rows[:1] * 5000, raw_products=products
    )


@pytest.fixture(params=["awkward", "crowded"])
def data_dir(request, data_dirs, crowded):
    return crowded if request.param == "crowded" else data_dirs[request.param]


def run_reference_sql(data_dir, sql):
    return open_duckdb(data_dir).execute(expand_shared_sql(sql)).fetchall()


def get_week_start(day):
    return day - timedelta(days=day.weekday())


def test_distinct_customer_estimates_are_within_five_percent(spark, data_dir):
    customers = defaultdict(list)
    for row in run_reference_sql(
        data_dir, "SELECT store_id, customer_id, created_at::DATE FROM raw_transactions"
    ):
        if None not in row:
            store, customer, day = row
            for period in (
                ("day", day),
                ("week", get_week_start(day)),
                ("month", day.replace(day=1)),
            ):
                customers[(*period, store)].append(customer)
                customers[(*period, None)].append(customer)

    actual_rows = collect_tuples(queries.approx_distinct_customers(spark, data_dir))
    assert Counter(row[:3] for row in actual_rows) == Counter(customers.keys())
    for *key, row_count, estimate in actual_rows:
        customer_ids = customers[tuple(key)]
        assert row_count == len(customer_ids)
        assert estimate == pytest.approx(len(set(customer_ids)), rel=0.05, abs=2)


def test_store_overlap_error_is_within_five_percent_of_union_size(spark, data_dir):
    customers = defaultdict(set)
    for store, customer in run_reference_sql(
        data_dir, "SELECT store_id, customer_id FROM raw_transactions"
    ):
        if None not in (store, customer):
            customers[store].add(customer)

    actual_rows = sorted(collect_tuples(queries.approx_store_overlap(spark, data_dir)))
    assert [row[:2] for row in actual_rows] == list(combinations(sorted(customers), 2))
    for store_a, store_b, *estimates in actual_rows:
        intersection_size = len(customers[store_a] & customers[store_b])
        union_size = len(customers[store_a] | customers[store_b])
        assert estimates == pytest.approx(
            [intersection_size, union_size], abs=max(0.05 * union_size, 2)
        )
        assert 0 <= estimates[0] <= estimates[1]


def test_percentiles_are_observed_amounts_within_half_percent_rank_error(
    spark, data_dir
):
    sql = "SELECT store_id, month_start, list(amount::DOUBLE ORDER BY amount) FROM (${sales}) GROUP BY ALL"
    amounts_by_group = {
        (store, month): amounts
        for store, month, amounts in run_reference_sql(data_dir, sql)
    }

    actual_rows = collect_tuples(queries.approx_amount_quantiles(spark, data_dir))
    assert Counter(row[:2] for row in actual_rows) == Counter(amounts_by_group.keys())
    for store, month, count, *percentiles in actual_rows:
        amounts = amounts_by_group[store, month]
        assert count == len(amounts)
        assert percentiles == sorted(percentiles)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            assert value in amounts
            assert bisect_left(amounts, value) <= (quantile + 0.005) * count + 1
            assert bisect_right(amounts, value) >= (quantile - 0.005) * count - 1


def test_best_sellers_include_all_with_one_percent_share_and_none_below_half_percent(
    spark, data_dir
):
    rows = run_reference_sql(
        data_dir,
        "SELECT DISTINCT transaction_id, product_id, created_at::DATE FROM raw_transactions",
    )
    counts = Counter(
        (get_week_start(day), product)
        for _, product, day in rows
        if None not in (product, day)
    )
    totals = Counter(week for week, _ in counts.elements())

    actual_rows = collect_tuples(queries.approx_best_sellers(spark, data_dir))
    assert {row[:2] for row in actual_rows} >= {
        key for key, count in counts.items() if count >= 0.01 * totals[key[0]]
    }
    for week, product, estimate, week_total in actual_rows:
        assert week_total == totals[week]
        assert counts[week, product] >= 0.005 * week_total
        assert estimate == pytest.approx(counts[week, product], abs=0.005 * week_total)


def test_daily_summary_size_is_bounded_for_large_catalogue(spark, crowded):
    sizes_df = (
        summarize_daily_best_sellers(DataFolder(spark, crowded).transactions)
        .drop("count")
        .groupBy("date")
        .count()
    )
    assert {size for _, size in collect_tuples(sizes_df)} == {401}
