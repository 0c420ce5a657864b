"""Tests for reports and checks against hand-computed values, to catch bugs shared by the code and its reference SQL.

All test data is synthetic.
"""

from __future__ import annotations

import math
from datetime import date

import pytest

from tests.corner_shop import DAY, NEXT_DAY, TABLES, make_transaction
from tests.helpers import assert_rows_equal, at, write_data_folder
from tillhouse.queries import QUERIES

JULY, AUGUST = date(2025, 7, 1), date(2025, 8, 1)
WEEKS = [DAY, date(2025, 7, 28), date(2025, 8, 4)]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the corner shop dataset with the given table overrides."""
    return lambda name, **overrides: QUERIES[name](
        spark, write_data_folder(tmp_path, **TABLES | overrides)
    )


def make_transactions(*specs):
    return [make_transaction(number, *spec) for number, spec in enumerate(specs)]


@pytest.mark.parametrize(
    ("quantities", "expected"),
    [
        ([-5, 2, -1], [("T0", None, 0, False), ("T2", "T1", 1, True)]),
        ([1, 1, -1, -1], [("T2", "T0", 1, True), ("T3", "T1", 1, True)]),
        (
            [3, -2, -4, 2, -2],
            [("T1", "T0", 2, True), ("T2", "T0", 1, False), ("T4", "T3", 2, True)],
        ),
    ],
)
def test_returns_are_matched_to_purchases_per_unit(run, quantities, expected):
    transactions = make_transactions(
        *(
            ("C1", "P1", "S1", units, f"2025-07-21 1{hour}:00")
            for hour, units in enumerate(quantities)
        )
    )
    result_df = run("returns_matched_to_purchases", raw_transactions=transactions)
    assert_rows_equal(
        result_df.select(
            "transaction_id", "purchase_id", "covered_units", "is_covered"
        ),
        expected,
    )


def test_revenue_bridge_reconciles_and_flags_partial_months(run):
    july = [("C1", "P1", "S1", 1, f"2025-07-{day} 10:00") for day in (21, 22)]
    august = [
        ("C1", "P1", "S1", 3, "2025-08-02 10:00"),
        ("C1", "P2", "S1", 4, "2025-08-02 11:00"),
    ]
    products = [
        *TABLES["raw_products"],
        ("P1", "Coffee", "drinks", "12.00", 50, "2025-08-01 00:00"),
    ]
    result_df = run(
        "category_revenue_bridge",
        raw_transactions=make_transactions(*july, *august),
        raw_products=products,
    )
    expected_july = ("drinks", JULY, 0.0, None, None, None, 20.0, 2, 0, True)
    assert_rows_equal(
        result_df,
        [expected_july, ("drinks", AUGUST, 20.0, 10.0, 6.0, 10.0, 46.0, 1, 2, True)],
    )


def test_reorder_points_ignore_sales_outside_lookback_window(run):
    regular_sales = [
        ("C1", "P1", "S1", 4, f"2025-08-{day:02} 10:00") for day in range(1, 29, 2)
    ]
    transactions = make_transactions(
        *regular_sales,
        ("C1", "P1", "S1", 99, "2025-07-31 23:59"),
        ("C1", "P2", "S1", 1, "2026-08-01 10:00"),
    )
    runs = [(1, "ingest", "2025-08-29", 1, "success", None)]
    result_df = run(
        "product_reorder_points", raw_transactions=transactions, daily_runs=runs
    )
    assert_rows_equal(result_df, [("P1", 2.0, 2.0, 1.645 * 2 * math.sqrt(7), 23)])


def test_truncated_foreign_key_is_repaired_only_on_unique_prefix_match(run):
    products = [{"product_id": code} for code in ("KD-217", "KD-305")]
    transactions = make_transactions(
        *(
            ("C1", code, "S1", 1, "2025-07-21 10:00")
            for code in ("KD-21", "KD-", " kd-305", "ZZ")
        )
    )
    result_df = run(
        "foreign_key_repairs", raw_products=products, raw_transactions=transactions
    )
    repairs = [
        ("KD-21", "cut_short", "KD-217", 5),
        (" kd-305", "case_or_spaces", "KD-305", 6),
    ]
    unresolved = [("KD-", "ambiguous", None, None), ("ZZ", "unknown", None, None)]
    assert_rows_equal(
        result_df.select("missing_id", "fault", "suggested_id", "matched_length"),
        repairs + unresolved,
    )


def test_like_for_like_growth_excludes_new_stores(run):
    sales = [
        ("C1", "P1", "S1", 2, "2025-07-21 10:00"),
        ("C1", "P1", "S1", 3, "2025-07-28 10:00"),
    ]
    result_df = run(
        "like_for_like_sales",
        raw_transactions=make_transactions(
            *sales, ("C1", "P1", "S2", 9, "2025-07-28 10:00")
        ),
    )
    assert_rows_equal(
        result_df,
        [(WEEKS[0], 1, 20.0, 0, 0.0, None), (WEEKS[1], 2, 120.0, 1, 30.0, 0.5)],
    )


def test_lifecycle_counts_new_retained_reactivated_and_lapsed_customers(run):
    visits = [("C1", 0), ("C1", 1), ("C2", 0), ("C2", 2), ("C3", 2)]
    transactions = make_transactions(
        *(
            (customer, "P1", "S1", 1, f"{WEEKS[week]} 10:00")
            for customer, week in visits
        )
    )
    expected = [(WEEKS[0], 2, 0, 0, 0), (WEEKS[1], 0, 1, 0, 1), (WEEKS[2], 1, 0, 1, 1)]
    assert_rows_equal(
        run("customer_lifecycle", raw_transactions=transactions), expected
    )


def test_cashier_return_rate_is_scored_against_chain_average(run):
    cashier_quantities = [("E1", -1)] * 3 + [("E1", 1)] + [("E2", -1)] + [("E2", 1)] * 3
    transactions = [
        {
            "transaction_id": f"T{number}",
            "employee_id": cashier,
            "quantity": units,
            "created_at": "2025-07-21 10:00",
        }
        for number, (cashier, units) in enumerate(cashier_quantities)
    ]
    result_df = run("cashier_return_rates", raw_transactions=transactions * 2)
    assert_rows_equal(
        result_df,
        [("E1", JULY, 4, 3, 0.5, 0.75, 1.0), ("E2", JULY, 4, 1, 0.5, 0.25, -1.0)],
    )


def test_till_load_counts_visits_not_line_items(run):
    one_visit = [
        ("C1", product, "S1", 1, "2025-07-21 10:05") for product in ("P1", "P2")
    ]
    three_visits = [
        ("C1", "P1", "S1", 1, f"2025-07-28 10:{minute}") for minute in (10, 20, 30)
    ]
    result_df = run(
        "store_till_load", raw_transactions=make_transactions(*one_visit, *three_visits)
    )
    assert_rows_equal(result_df, [("S1", 1, 10, 2, 2.0, 3, 2.0)])


def test_arrival_completeness_is_cumulative_over_lag_days(run):
    arrivals = [
        "2025-07-20 23:00",
        "2025-07-21 11:00",
        "2025-07-22 00:00",
        "2025-07-26 09:00",
    ]
    transactions = [
        (*make_transaction(n, "C1", "P1", "S1", 1, "2025-07-21 10:00")[:-1], time)
        for n, time in enumerate(arrivals)
    ]
    result_df = run(
        "arrival_completeness", raw_transactions=transactions + transactions[-1:]
    )
    assert_rows_equal(
        result_df, [(DAY, 0, 2, 0.5), (DAY, 1, 1, 0.75), (DAY, 5, 1, 1.0)]
    )


def test_value_drift_is_total_variation_distance(run):
    visits = [("S1", 0), ("S2", 0), ("S1", 1), ("S1", 1), ("S2", 1), ("S3", 1)]
    transactions = make_transactions(
        *(("C1", "P1", store, 1, f"{WEEKS[week]} 10:00") for store, week in visits)
    )
    no_drift_rows = [
        (name, WEEKS[1], 4, 0, 0.0) for name in ("quantity", "payment_method", "hour")
    ]
    assert_rows_equal(
        run("transaction_value_drift", raw_transactions=transactions),
        [("store_id", WEEKS[1], 4, 1, 0.25), *no_drift_rows],
    )


def test_spelling_variants_are_distinguished_from_renames(run):
    names = ["Caf\u00e9", " CAF\u00c9 ", "Cafe\u0301", "Caf\u00e9", "Bakery"]
    result_df = run(
        "name_spelling_variants", raw_stores=[("S1", name, None) for name in names]
    )
    assert_rows_equal(result_df, [("stores", "S1", names[1], 3)])


def test_file_inventory_detects_duplicate_file_and_changed_header(run):
    header = "store_id,store_name,created_at"
    files = {
        "a": [header, "S1,One,"],
        "b": [header, "S1,One,"],
        "c": ["store_name,store_id,created_at"],
    }
    records = [
        (f"staging/stores/{name}", record_no, text)
        for name in files
        for record_no, text in enumerate(files[name], start=1)
    ]
    result_df = run(
        "landing_file_inventory",
        landing_records=[(n, *record) for n, record in enumerate(records)],
    )
    expected = [
        ("a", 1, 37, True, None),
        ("b", 1, 37, True, "staging/stores/a"),
        ("c", 0, 30, False, None),
    ]
    assert_rows_equal(
        result_df, [(f"staging/stores/{name}", *fields) for name, *fields in expected]
    )


def test_quarantine_releases_only_records_with_fixable_formatting(run):
    texts = ["T1,,,,,3.0,,21/07/2025 14:05", "T2,,,,,3.5,,", "T3,,,,,3,,"]
    records = [
        (number, "staging/transactions/a", number + 2, text)
        for number, text in enumerate(texts)
    ]
    expected = [
        (0, "quantity", True, "T1", 3, at("2025-07-21 14:05")),
        (1, "quantity", False, None, None, None),
    ]
    assert_rows_equal(
        run("landing_quarantine_release", landing_records=records), expected
    )


def test_customer_history_adds_scd2_version_only_when_attributes_change(run):
    updates = [("Ani", DAY), ("Ani", NEXT_DAY), ("Ani B.", WEEKS[1]), ("Ani", WEEKS[2])]
    result_df = run(
        "dim_customers_history",
        raw_customers=[("C1", name, None, f"{day}") for name, day in updates],
    )
    starts = [at(f"{day}") for day in WEEKS]
    periods = zip(
        [1, 2, 3], ["Ani", "Ani B.", "Ani"], starts, [*starts[1:], None], strict=True
    )
    assert_rows_equal(
        result_df,
        [
            ("C1", version, name, None, start, end, end is None)
            for version, name, start, end in periods
        ],
    )


def test_surrogate_keys_are_assigned_to_registered_before_inferred_customers(run):
    result_df = run(
        "customer_surrogate_keys",
        raw_transactions=make_transactions(("C0", "P1", "S1", 1, "2025-07-01 10:00")),
    )
    assert_rows_equal(
        result_df.drop("first_seen_at"),
        [(1, "C1", False), (2, "C2", False), (3, "C0", True)],
    )
