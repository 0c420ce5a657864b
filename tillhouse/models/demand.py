"""Store traffic forecasting and price elasticity estimation."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    desc,
    explode,
    lit,
    log,
    median,
    regr_intercept,
    regr_slope,
    sequence,
    weekday,
    when,
    zeroifnull,
)

from tillhouse.functions.dates import interval_literal
from tillhouse.operators.joins import skew_join
from tillhouse.operators.picking import get_max_per_key
from tillhouse.operators.running import sum_before, add_running_aggregates
from tillhouse.plans.prices import detect_price_changes
from tillhouse.plans.sales import (
    deduplicate_transactions,
    filter_not_null,
    filter_known_products,
)
from tillhouse.reports.stores import compute_daily_traffic
from tillhouse.session import materialize

# Half-life of the exponential decay applied to daily traffic when estimating a store's level.
_HALF_LIFE_DAYS = 21
# No regression is fitted unless the range of log price changes exceeds this tolerance.
_PRICE_CHANGE_TOLERANCE = 1e-9


def forecast_traffic(
    transactions: DataFrame, cutoff: date, horizon_days: int = 14
) -> DataFrame:
    """Forecast each store's daily transactions from ``cutoff``, with actuals and a baseline from the week before it.

    The forecast is the store's recent share of chain-wide traffic times the chain's median for that weekday.
    Shares are unaffected by chain-wide promotions and missing data loads, and the median is robust to both.
    """
    daily = materialize(compute_daily_traffic(transactions), "daily-traffic")
    history = daily.filter(col("date") < lit(cutoff))
    decayed_count = col("transaction_count") * F.pow(
        0.5, datediff(lit(cutoff), "date") / _HALF_LIFE_DAYS
    )
    chain_daily = history.groupBy("date").agg(
        F.sum("transaction_count").alias("transaction_count")
    )
    chain_weights = chain_daily.select(
        "date",
        F.sum(decayed_count).over(Window.orderBy(desc("date"))).alias("chain_weight"),
    )
    store_weights = history.groupBy("store_id").agg(
        F.min("date").alias("date"), F.sum(decayed_count).alias("store_weight")
    )
    shares = store_weights.join(chain_weights, "date").selectExpr(
        "store_id", "try_divide(store_weight, chain_weight) AS share"
    )

    recent = chain_daily.filter(
        col("date") >= lit(cutoff - timedelta(days=2 * _HALF_LIFE_DAYS))
    )
    weekday_medians = recent.groupBy(weekday("date").alias("weekday")).agg(
        median("transaction_count").alias("usual")
    )
    last_week = history.filter(col("date") >= lit(cutoff - timedelta(days=7)))
    baselines = last_week.selectExpr(
        "store_id", "weekday(date) AS weekday", "transaction_count AS before"
    )

    forecast_dates = sequence(
        lit(cutoff), lit(cutoff + timedelta(days=horizon_days - 1))
    )
    calendar = shares.withColumn("date", explode(forecast_dates)).withColumn(
        "weekday", weekday("date")
    )
    return (
        calendar.join(daily, ["store_id", "date"], "left")
        .join(baselines, ["store_id", "weekday"], "left")
        .join(weekday_medians, "weekday", "left")
        .select(
            "store_id",
            "date",
            zeroifnull("transaction_count").alias("actual"),
            zeroifnull("before").alias("baseline"),
            zeroifnull(col("share") * col("usual")).alias("forecast"),
        )
    )


def estimate_price_elasticity(
    transactions: DataFrame, products: DataFrame, window_days: int = 14
) -> DataFrame:
    """Fit a least-squares regression of log demand change on log price change for each category.

    Demand change compares the transaction counts in the ``window_days`` before and after each price change.
    """
    valid_prices = filter_not_null(products, "created_at").filter(col("price") > 0)
    price_history = get_max_per_key(
        valid_prices, ["product_id", "created_at"], ["price", "category"]
    )
    changes = materialize(
        filter_not_null(detect_price_changes(price_history), "previous_price"),
        "price-changes",
    )
    repriced_product_transactions = deduplicate_transactions(
        filter_known_products(transactions, changes), ["product_id"]
    )
    counts = _count_transactions_around_changes(
        changes, repriced_product_transactions, window_days
    )
    x = log(col("price").cast("double") / col("previous_price").cast("double"))
    y = log((col("after") + 1) / (col("before") + 1))
    has_variation = F.max(x) - F.min(x) > _PRICE_CHANGE_TOLERANCE
    by_category = skew_join(changes, counts, ["product_id", "created_at"]).groupBy(
        "category"
    )
    return by_category.agg(
        count("*").alias("change_count"),
        when(has_variation, regr_slope(y, x)).alias("elasticity"),
        when(has_variation, regr_intercept(y, x)).alias("intercept"),
    )


def _count_transactions_around_changes(
    changes: DataFrame, transactions: DataFrame, window_days: int
) -> DataFrame:
    """Count transactions ``before`` and ``after`` each price change as differences of a running count.

    The running count is read at three window boundaries per change, which avoids a range join with transactions.
    """
    boundaries = changes.selectExpr(
        "product_id", "created_at AS changed_at", "explode(array(-1, 0, 1)) AS mark"
    )
    boundaries = boundaries.withColumn(
        "created_at",
        col("changed_at") + interval_literal(days=window_days) * col("mark"),
    )
    timestamp_counts = transactions.groupBy("product_id", "created_at").count()
    timeline = boundaries.unionByName(timestamp_counts, allowMissingColumns=True)
    boundaries_first = ["created_at", col("mark").isNull()]
    running_counts = add_running_aggregates(
        timeline, ["product_id"], boundaries_first, so_far=sum_before(col("count"))
    )
    count_at_start, count_at_change, count_at_end = (
        F.max(when(col("mark") == offset, col("so_far"))) for offset in (-1, 0, 1)
    )
    per_change = filter_not_null(running_counts, "mark").groupBy(
        "product_id", col("changed_at").alias("created_at")
    )
    return per_change.agg(
        (count_at_change - count_at_start).alias("before"),
        (count_at_end - count_at_change).alias("after"),
    )
