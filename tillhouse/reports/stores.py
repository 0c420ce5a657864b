"""Store and employee reports. Window functions run only after aggregating to a daily or monthly grain."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    greatest,
    hour,
    lag,
    lit,
    median,
    rank,
    struct,
    weekday,
    when,
    zeroifnull,
)

from tillhouse.functions.dates import day_of, month_start
from tillhouse.functions.numbers import safe_divide
from tillhouse.functions.text import normalize_label
from tillhouse.operators.days import fill_missing_days
from tillhouse.operators.running import median_from_ranks, compute_value_ranks
from tillhouse.plans.sales import (
    get_latest_value,
    deduplicate_transactions,
    filter_not_null,
    build_sales,
)


def build_daily_summary(
    transactions: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Compute revenue, sale count, average amount, customer count and top product per store and day in one pass."""
    store_day_keys = ["store_id", "date"]
    sales = build_sales(transactions, products, "store_id", "customer_id").withColumn(
        "date", day_of()
    )
    by_product_or_customer = sales.groupingSets(
        [[*store_day_keys, "product_id"], [*store_day_keys, "customer_id"]],
        *store_day_keys,
        "product_id",
        "customer_id",
    ).agg(
        count("*").alias("sales"),
        F.sum("amount").alias("amount"),
        F.sum("quantity").alias("units"),
    )
    is_product_row = col("product_id").isNotNull()
    daily_totals = by_product_or_customer.groupBy(*store_day_keys).agg(
        F.sum(when(is_product_row, col("amount"))).alias("revenue"),
        F.sum(when(is_product_row, col("sales"))).alias("sale_count"),
        count("customer_id").alias("customer_count"),
        F.min(when(is_product_row, struct(-col("units"), "product_id", "units"))).alias(
            "top"
        ),
    )
    return daily_totals.join(
        get_latest_value(stores, "store_id", "store_name"), "store_id", "left"
    ).select(
        *store_day_keys,
        "store_name",
        col("revenue").cast("double"),
        "sale_count",
        safe_divide(col("revenue"), col("sale_count")).alias("avg_amount"),
        "customer_count",
        col("top.product_id").alias("top_product_id"),
        col("top.units").alias("top_product_units"),
    )


def compute_daily_revenue(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Return the exact total ``amount`` per store and day, omitting days without sales."""
    sales = build_sales(filter_not_null(transactions, "store_id"), products, "store_id")
    return sales.groupBy("store_id", day_of().alias("date")).agg(
        F.sum("amount").alias("amount")
    )


def compute_sales_trend(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Return zero-filled daily revenue per store with a 7-day average, month-to-date total and week-over-week change."""
    revenue = zeroifnull("amount")
    store_window = Window.partitionBy("store_id").orderBy("date")
    rolling_window = store_window.rowsBetween(-6, 0)
    month_window = Window.partitionBy("store_id", month_start("date")).orderBy("date")
    return fill_missing_days(
        compute_daily_revenue(transactions, products), ["store_id"]
    ).select(
        "store_id",
        "date",
        revenue.cast("double").alias("revenue"),
        safe_divide(
            F.sum(revenue).over(rolling_window), count("*").over(rolling_window)
        ).alias("avg_7_days"),
        F.sum(revenue).over(month_window).cast("double").alias("month_to_date"),
        (revenue - lag(revenue, 7).over(store_window))
        .cast("double")
        .alias("week_change"),
    )


def compute_daily_traffic(transactions: DataFrame) -> DataFrame:
    """Count distinct transactions per store and day, omitting days without transactions."""
    deduplicated = deduplicate_transactions(transactions, ["store_id"])
    return deduplicated.groupBy("store_id", day_of().alias("date")).agg(
        count("*").alias("transaction_count")
    )


def detect_traffic_outliers(transactions: DataFrame, threshold: float = 4) -> DataFrame:
    """Find days when a store's traffic is over ``threshold`` median absolute deviations from its median for that weekday."""
    daily_traffic = fill_missing_days(
        compute_daily_traffic(transactions), ["store_id"]
    ).fillna(0, ["transaction_count"])
    weekday_window = Window.partitionBy("store_id", weekday("date"))
    deviation = col("transaction_count") - col("usual_count")
    return (
        daily_traffic.withColumn(
            "usual_count", median("transaction_count").over(weekday_window)
        )
        .withColumn("spread", median(F.abs(deviation)).over(weekday_window))
        .withColumn("score", deviation / greatest("spread", lit(1.0)))
        .filter(F.abs("score") > threshold)
    )


def compute_checkout_load(transactions: DataFrame) -> DataFrame:
    """Compute average visits, peak visits and visits per cashier by store, weekday (Monday is 1) and hour.

    A visit is a group of rows with the same store, cashier, customer and timestamp. Averages include only the days
    with at least one visit in that hour.
    """
    valid_transactions = filter_not_null(
        transactions, "store_id", "employee_id", "created_at"
    )
    visits = valid_transactions.select(
        "store_id", "employee_id", "customer_id", "created_at"
    ).distinct()
    hourly_counts = visits.groupBy(
        "store_id", day_of().alias("date"), hour("created_at").alias("hour")
    ).agg(count("*").alias("visits"), count_distinct("employee_id").alias("cashiers"))
    return hourly_counts.groupBy(
        "store_id", (weekday("date") + 1).alias("weekday"), "hour"
    ).agg(
        count("*").alias("days"),
        avg("visits").alias("avg_visits"),
        F.max("visits").alias("peak_visits"),
        (F.sum("visits") / F.sum("cashiers")).alias("visits_per_cashier"),
    )


def compute_payment_mix(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Compute sale count, revenue, exact median amount and share of sales per store, month and payment method."""
    group_keys = ["store_id", "month_start", "method"]
    sales = build_sales(
        transactions, products, "store_id", "payment_method"
    ).withColumns(
        {
            "month_start": month_start(),
            "method": coalesce(normalize_label("payment_method"), lit("unknown")),
        }
    )
    amount_ranks = compute_value_ranks(sales, group_keys, "amount")
    method_totals = amount_ranks.groupBy(*group_keys).agg(
        F.sum("equal").alias("sale_count"),
        F.sum(col("amount") * col("equal")).cast("double").alias("revenue"),
        median_from_ranks("amount").alias("median_amount"),
    )
    store_sale_count = F.sum("sale_count").over(
        Window.partitionBy("store_id", "month_start")
    )
    return method_totals.withColumn("sale_share", col("sale_count") / store_sale_count)


def compute_employee_sales(
    transactions: DataFrame, products: DataFrame, employees: DataFrame
) -> DataFrame:
    """Compute each employee's monthly sale count, revenue, sales at other stores and revenue rank in their home store."""
    sales = build_sales(
        filter_not_null(transactions, "employee_id"),
        products,
        "employee_id",
        "store_id",
    )
    sales_by_store = sales.groupBy(
        "employee_id", month_start().alias("month_start"), "store_id"
    ).agg(count("*").alias("sales"), F.sum("amount").alias("amount"))
    home_stores = get_latest_value(
        employees, "employee_id", "store_id"
    ).withColumnRenamed("store_id", "home_store_id")
    away_sales = when(col("store_id") != col("home_store_id"), col("sales")).otherwise(
        0
    )
    grouped = sales_by_store.join(home_stores, "employee_id").groupBy(
        "employee_id", "month_start", "home_store_id"
    )
    monthly_totals = grouped.agg(
        F.sum("sales").alias("sale_count"),
        F.sum("amount").alias("revenue"),
        F.sum(away_sales).alias("away_count"),
    )
    home_store_window = Window.partitionBy("home_store_id", "month_start").orderBy(
        desc("revenue")
    )
    ranked = monthly_totals.withColumn("home_rank", rank().over(home_store_window))
    return ranked.withColumn("revenue", col("revenue").cast("double"))
