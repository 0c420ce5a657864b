"""Customer reports. Rows are pre-aggregated per customer and day to limit skew from the walk-in account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    expr,
    lit,
    zeroifnull,
)

from tillhouse.functions.dates import day_of, week_start
from tillhouse.operators.joins import skew_join
from tillhouse.operators.running import compute_value_ranks
from tillhouse.plans.sales import filter_not_null, build_sales
from tillhouse.schemas import AMOUNT
from tillhouse.session import materialize

_SCORE_LEVELS = 5


def build_purchase_profiles(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each customer's recency (as of the chain's last sale), purchase days, sale count and revenue."""
    sales = build_sales(transactions, products, "customer_id")
    per_customer = sales.groupBy("customer_id").agg(
        F.max(day_of()).alias("last_day"),
        count_distinct(day_of()).alias("sale_days"),
        count("*").alias("sale_count"),
        F.sum("amount").alias("revenue"),
    )
    profiles = materialize(per_customer, "buying-profiles")
    as_of_date = profiles.agg(F.max("last_day")).first()[0]
    recency = datediff(lit(as_of_date), "last_day")
    return (
        filter_not_null(profiles, "customer_id")
        .withColumn("recency_days", recency)
        .drop("last_day")
    )


def compute_rfm_scores(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Score recency, frequency and monetary value from 1 to 5, based on the share of customers ranked strictly lower."""
    profiles = build_purchase_profiles(transactions, products).select(
        "customer_id", "recency_days", "sale_days", "revenue"
    )
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("sale_days"),
        "m_score": col("revenue"),
    }
    scored = profiles.withColumns(
        {name: metric.cast(AMOUNT) for name, metric in metrics.items()}
    )
    ranks = compute_value_ranks(
        scored.unpivot([], list(metrics), "measure", "merit"), ["measure"], "merit"
    )
    level = expr(f"int(1 + {_SCORE_LEVELS} * below div (below + equal + above))").alias(
        "level"
    )
    levels = materialize(ranks.select("measure", "merit", level), "score-levels")
    for name in metrics:
        metric_levels = levels.filter(col("measure") == name).select(
            col("merit").alias(name), "level"
        )
        scored = (
            skew_join(scored, metric_levels, [name])
            .withColumn(name, col("level"))
            .drop("level")
        )
    return scored.withColumn("revenue", col("revenue").cast("double"))


def compute_cohort_retention(
    customers: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compute the share of each weekly signup cohort that made a purchase in each week since signup."""
    members = (
        filter_not_null(customers, "created_at")
        .groupBy("customer_id")
        .agg(F.min(week_start()).alias("cohort_week"))
    )
    purchases = filter_not_null(transactions, "customer_id", "created_at")
    customer_weeks = purchases.select(
        "customer_id", week_start().alias("week")
    ).distinct()
    active_counts = (
        customer_weeks.join(members, "customer_id")
        .groupBy("cohort_week", "week")
        .agg(count("*").alias("active"))
    )

    last_week = transactions.agg(week_start(F.max("created_at"))).scalar()
    cohorts = (
        members.groupBy("cohort_week")
        .agg(count("*").alias("cohort_size"))
        .withColumn("last_week", last_week)
    )
    week_offsets = cohorts.filter("cohort_week <= last_week").withColumn(
        "week_no",
        explode(expr("sequence(0, int(datediff(last_week, cohort_week) div 7))")),
    )
    calendar = week_offsets.withColumn(
        "week", date_add("cohort_week", col("week_no") * 7)
    )
    return calendar.join(active_counts, ["cohort_week", "week"], "left").select(
        "cohort_week",
        "week_no",
        "cohort_size",
        zeroifnull("active").alias("active_customers"),
        (zeroifnull("active") / col("cohort_size")).alias("retention"),
    )
