"""Growth reports: price-volume revenue bridge, like-for-like store growth and customer lifecycle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    date_add,
    datediff,
    expr,
    lag,
    lead,
    month,
    unix_date,
    when,
    year,
    zeroifnull,
)

from tillhouse.functions.dates import day_of, month_start, week_start
from tillhouse.functions.numbers import safe_divide, sum_or_zero
from tillhouse.functions.text import normalize_label
from tillhouse.plans.prices import build_fact_at_sale_prices
from tillhouse.plans.sales import get_current_products, filter_not_null
from tillhouse.reports.stores import compute_daily_revenue


def build_revenue_bridge(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Split each category's month-over-month revenue change into volume, price and range effects, exact to the cent.

    For products with positive net units in both months, the volume effect is the change in units at the previous
    month's average price, and the remainder is the price effect. The change for all other products is the range
    effect. Sales are valued at the price in effect at the time of sale. ``is_partial`` flags missing days in either
    month. Effects are null if the previous month has no data.
    """
    sales = filter_not_null(
        build_fact_at_sale_prices(transactions, products), "unit_price", "quantity"
    )
    monthly = sales.groupBy("product_id", month_start().alias("month_start")).agg(
        F.sum("quantity").alias("units"),
        F.sum(col("unit_price") * col("quantity")).alias("revenue"),
    )
    # Emit each month twice, as the current period and as the next month's prior period, so one groupBy aligns them.
    stacked = monthly.selectExpr(
        "product_id",
        """stack(2, month_start, units, revenue, NULL, NULL, add_months(month_start, 1), NULL, NULL, units, revenue)
           AS (month_start, units, revenue, old_units, old_revenue)""",
    )
    measure_cols = ("units", "revenue", "old_units", "old_revenue")
    month_pairs = stacked.groupBy("product_id", "month_start").agg(
        *(sum_or_zero(name).alias(name) for name in measure_cols)
    )

    sold_in_both_months = (col("units") > 0) & (col("old_units") > 0)
    change = col("revenue") - col("old_revenue")
    volume_effect = when(
        sold_in_both_months,
        expr("((units - old_units) * old_revenue * 100 div old_units) * 0.01"),
    )
    categories = get_current_products(products, "category").select(
        "product_id", normalize_label("category").alias("category")
    )
    grouped = month_pairs.join(categories, "product_id").groupBy(
        "category", "month_start"
    )
    effects = {
        "volume_effect": volume_effect,
        "price_effect": change - volume_effect,
        "range_effect": when(~sold_in_both_months, change),
    }
    amounts = {
        "previous_revenue": col("old_revenue"),
        **effects,
        "revenue": col("revenue"),
    }
    totals = grouped.agg(
        *(
            sum_or_zero(amount).cast("double").alias(name)
            for name, amount in amounts.items()
        )
    )
    coverage = _compute_monthly_coverage(transactions)
    bridge = totals.join(coverage, "month_start").select(
        *totals.columns, *coverage.columns[1:]
    )
    return bridge.withColumns(
        {name: when(col("previous_days_covered") > 0, col(name)) for name in effects}
    )


def _compute_monthly_coverage(transactions: DataFrame) -> DataFrame:
    """For each month with transactions, count days with data in it and the previous month, and flag gaps in either."""
    dates = (
        filter_not_null(transactions, "created_at")
        .select(day_of().alias("date"))
        .distinct()
    )
    monthly = dates.groupBy(month_start("date").alias("month_start")).agg(
        count("*").alias("days_covered")
    )
    previous_month_window = Window.orderBy(
        year("month_start") * 12 + month("month_start")
    ).rangeBetween(-1, -1)
    coverage = monthly.withColumn(
        "previous_days_covered",
        zeroifnull(F.sum("days_covered").over(previous_month_window)),
    )
    calendar_days = datediff(
        add_months("month_start", 1), add_months("month_start", -1)
    )
    return coverage.withColumn(
        "is_partial", col("days_covered") + col("previous_days_covered") < calendar_days
    )


def compute_like_for_like_growth(
    transactions: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute the chain's weekly revenue, and its growth across store-days that also had sales a week earlier.

    This prevents store openings, closures and missing loads from appearing as growth or decline.
    """
    previous_week_window = (
        Window.partitionBy("store_id").orderBy(unix_date("date")).rangeBetween(-7, -7)
    )
    store_days = compute_daily_revenue(transactions, products).withColumn(
        "earlier", F.sum("amount").over(previous_week_window)
    )
    comparable_revenue = sum_or_zero(when(col("earlier").isNotNull(), col("amount")))
    previous_revenue = sum_or_zero("earlier")
    return store_days.groupBy(week_start("date").alias("week_start")).agg(
        count("*").alias("store_days"),
        F.sum("amount").cast("double").alias("revenue"),
        count("earlier").alias("comparable_days"),
        comparable_revenue.cast("double").alias("comparable_revenue"),
        when(
            previous_revenue > 0,
            safe_divide(comparable_revenue - previous_revenue, previous_revenue),
        ).alias("growth"),
    )


def customer_lifecycle(transactions: DataFrame) -> DataFrame:
    """Count each week's new, retained and reactivated customers, and the previous week's customers who lapsed."""
    purchases = filter_not_null(transactions, "customer_id", "created_at")
    customer_weeks = purchases.select(
        "customer_id", week_start().alias("week")
    ).distinct()
    customer_window = Window.partitionBy("customer_id").orderBy("week")
    gap_days = datediff("week", lag("week").over(customer_window))
    states = customer_weeks.withColumns(
        {
            "state": when(gap_days == 7, "retained")
            .when(gap_days > 7, "reactivated")
            .otherwise("new"),
            "next_state": when(
                ~lead("week").over(customer_window).eqNullSafe(date_add("week", 7)),
                "lapsed",
            ),
        }
    )
    transitions = states.selectExpr(
        "stack(2, week, state, date_add(week, 7), next_state) AS (week_start, state)"
    )
    in_range = transitions.filter(
        col("week_start") <= transactions.agg(week_start(F.max("created_at"))).scalar()
    )
    state_names = ("new", "retained", "reactivated", "lapsed")
    return in_range.groupBy("week_start").agg(
        *(
            count_if(col("state") == state).alias(f"{state}_customers")
            for state in state_names
        )
    )
