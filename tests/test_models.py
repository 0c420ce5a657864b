"""Tests for models: edge-case behaviour, no leakage of future data, and accuracy on held-out weeks."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.corner_shop import make_transaction
from tests.helpers import assert_rows_equal, make_df, open_duckdb, collect_tuples
from tillhouse.models import queries
from tillhouse.models.categories import predict_categories
from tillhouse.models.clusters import segment_customers
from tillhouse.models.demand import forecast_traffic
from tillhouse.models.recommendations import recommend_products
from tillhouse.models.repeat_purchase import score_repeat_purchases
from tillhouse.plain_sql import expand_shared_sql
from tillhouse.schemas import PRODUCTS
from tillhouse.sources.inputs import DataFolder

CUTOFF = date(2025, 10, 27)


def get_dated_transactions(data_dir, *columns):
    """Return the given columns and the date of each distinct transaction, dropping rows where any of them is null."""
    sql = f"SELECT {', '.join(columns)}, created_at::DATE FROM (SELECT DISTINCT * FROM raw_transactions)"
    return [
        row for row in open_duckdb(data_dir).execute(sql).fetchall() if None not in row
    ]


def test_forecast_reports_actual_counts_and_has_no_data_leakage(spark, data_dirs):
    counts = Counter(get_dated_transactions(data_dirs["awkward"], "store_id"))
    cutoff = date(2025, 7, 28)
    expected = [
        (
            store,
            day,
            counts[store, day],
            counts[store, cutoff + timedelta(days=day.weekday() - 7)],
        )
        for store in {store for store, day in counts if day < cutoff}
        for day in (cutoff + timedelta(days=offset) for offset in range(14))
    ]
    transactions_df = DataFolder(spark, data_dirs["awkward"]).transactions
    result_df = forecast_traffic(transactions_df, cutoff)
    assert_rows_equal(result_df.drop("forecast"), expected)

    history_only_rows = collect_tuples(
        forecast_traffic(
            transactions_df.where(f"created_at < '{cutoff}'"), cutoff
        ).drop("actual")
    )
    assert_rows_equal(result_df.drop("actual"), history_only_rows)
    assert all(0 <= row[-1] < math.inf for row in history_only_rows)


@pytest.mark.parametrize("size", ["medium", "large"])
def test_forecast_outperforms_seasonal_naive_baseline(spark, data_dirs, size):
    pdf = queries.store_traffic_forecast(spark, data_dirs[size]).toPandas()
    assert (pdf.forecast - pdf.actual).abs().sum() < (
        pdf.baseline - pdf.actual
    ).abs().sum()


def test_repeat_purchase_scores_report_actual_history_and_have_no_data_leakage(
    spark, data_dirs
):
    purchase_ages = defaultdict(list)
    cutoff = date(2025, 8, 1)
    for customer, day in get_dated_transactions(data_dirs["awkward"], "customer_id"):
        purchase_ages[customer].append((cutoff - day).days)
    expected = [
        (
            customer,
            len(past_ages),
            min(past_ages),
            any(-4 < age <= 0 for age in all_ages),
        )
        for customer, all_ages in purchase_ages.items()
        if (past_ages := [age for age in all_ages if age > 0])
    ]
    transactions_df = DataFolder(spark, data_dirs["awkward"]).transactions
    result_df = score_repeat_purchases(transactions_df, cutoff, horizon_days=4)
    assert_rows_equal(result_df.drop("score"), expected)

    history_only_df = score_repeat_purchases(
        transactions_df.where(f"created_at < '{cutoff}'"), cutoff, horizon_days=4
    )
    scores = collect_tuples(history_only_df.select("customer_id", "score"))
    assert_rows_equal(result_df.select("customer_id", "score"), scores)
    assert all(0 <= score <= 1 for _, score in scores)


@pytest.mark.parametrize("size", ["medium", "large"])
def test_repeat_purchase_scores_meet_auc_threshold(spark, data_dirs, size):
    pdf = queries.repeat_purchase_scores(spark, data_dirs[size]).toPandas()
    positives = pdf.bought_again.sum()
    negatives = (~pdf.bought_again).sum()
    auc = (
        pdf.score.rank()[pdf.bought_again].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)
    assert auc >= 0.72


def test_segments_cover_all_customers_with_sales(spark, data_dirs):
    sql = """
        WITH sold AS (${sales})
        SELECT customer_id, (SELECT max(date) FROM sold) - max(date), count(*), sum(amount)::DOUBLE
        FROM sold WHERE customer_id IS NOT NULL GROUP BY customer_id
    """
    result_df = queries.customer_segments(spark, data_dirs["awkward"])
    assert_rows_equal(
        result_df.drop("segment"),
        open_duckdb(data_dirs["awkward"]).execute(expand_shared_sql(sql)).fetchall(),
    )
    assert result_df.where("segment NOT BETWEEN 0 AND 4").isEmpty()


@pytest.mark.parametrize("size", ["small", "medium", "large"])
def test_segmentation_converges_to_compact_clusters(spark, data_dirs, size):
    pdf = queries.customer_segments(spark, data_dirs[size]).toPandas()
    log_features = np.log1p(
        pdf[["recency_days", "sale_count", "revenue"]].clip(lower=0)
    ).to_numpy()
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    centroids = pd.DataFrame(scaled_features).groupby(pdf.segment).mean()
    squared_distances = ((scaled_features[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )

    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == pdf.segment).mean() >= 0.97
    assert (
        squared_distances[np.arange(len(pdf)), pdf.segment].sum()
        <= 0.35 * (scaled_features**2).sum()
    )


@pytest.mark.parametrize("size", ["awkward", "medium", "large"])
def test_recommendations_exclude_past_purchases_and_outperform_popularity_baseline(
    spark, data_dirs, size
):
    train_purchases = defaultdict(set)
    holdout_purchases = set()
    for customer, product, day in get_dated_transactions(
        data_dirs[size], "customer_id", "product_id"
    ):
        if day < CUTOFF:
            train_purchases[customer].add(product)
        else:
            holdout_purchases.add((customer, product))
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    recommendations = defaultdict(list)
    for customer, *entry in sorted(
        collect_tuples(queries.product_recommendations(spark, data_dirs[size]))
    ):
        recommendations[customer].append(entry)

    assert recommendations.keys() <= train_purchases.keys()
    hits = baseline_hits = 0
    for customer, purchased in train_purchases.items():
        baseline = list(
            islice(
                (product for product in best_sellers if product not in purchased), 10
            )
        )
        ranks, products, scores = (
            [entry[column] for entry in recommendations[customer]]
            for column in range(3)
        )
        assert ranks == list(range(1, len(baseline) + 1))
        assert len(
            {product for product in products if product in buyer_counts} - purchased
        ) == len(baseline)
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )
        hits += sum((customer, product) in holdout_purchases for product in products)
        baseline_hits += sum(
            (customer, product) in holdout_purchases for product in baseline
        )
    if size != "awkward":
        assert hits > baseline_hits


@pytest.mark.parametrize("customers", [["C1"], ["C1", "C2", "C3"]])
def test_models_handle_fewer_customers_than_clusters(shop, customers):
    data = shop(
        raw_transactions=[
            make_transaction(8, "C3", "P1", "S1", 1, "2025-07-21 15:00:00")
        ]
    )
    transactions_df = data.transactions.where(col("customer_id").isin(customers))

    assert segment_customers(transactions_df, data.products).count() == len(customers)
    unpurchased = (
        [("C1", "unknown"), ("C3", "P2"), ("C3", "unknown")]
        if len(customers) > 1
        else []
    )
    assert_rows_equal(
        recommend_products(transactions_df, CUTOFF).select("customer_id", "product_id"),
        unpurchased,
    )


def test_category_prediction_uses_case_insensitive_name_tokens(spark):
    train_ts = "2025-07-21 00:00:00"
    holdout_ts = "2025-09-01 00:00:00"
    products = [
        ("P1", "Green Tea", " Drinks ", train_ts),
        ("P2", "Black Tea", "drinks", train_ts),
        ("P3", "Garden Hose", "GARDEN", train_ts),
        ("P4", "hose reel", "", train_ts),
        ("P5", "HOSE REEL", "toys", holdout_ts),
        ("P6", None, None, holdout_ts),
        ("P7", "Iced tea", "garden", None),
    ]
    products_df = make_df(
        spark,
        PRODUCTS.schema,
        [(key, name, label, None, None, ts) for key, name, label, ts in products],
    )
    expected = [
        ("P4", None, "garden"),
        ("P5", "toys", "garden"),
        ("P6", None, "drinks"),
        ("P7", "garden", "drinks"),
    ]
    assert_rows_equal(predict_categories(products_df, date(2025, 9, 1)), expected)
    assert predict_categories(products_df, date(2025, 1, 1)).where(
        "predicted_category IS NULL"
    ).count() == len(products)


@pytest.mark.parametrize(("size", "accuracy"), [("medium", 0.3), ("large", 0.75)])
def test_category_prediction_meets_holdout_accuracy_threshold(
    spark, data_dirs, size, accuracy
):
    pdf = (
        queries.product_category_fill(spark, data_dirs[size])
        .dropna(subset="known_category")
        .toPandas()
    )
    assert (pdf.known_category == pdf.predicted_category).mean() >= accuracy
