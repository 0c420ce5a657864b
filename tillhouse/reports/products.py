"""Product reports. The catalogue grows with the data, so it is never ranked or sorted in a single task."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    date_add,
    desc,
    expr,
    lit,
    sqrt,
    when,
    zeroifnull,
)

from tillhouse.functions.dates import (
    ONE_DAY,
    created_on,
    day_of,
    day_range,
    get_processing_date,
    week_start,
)
from tillhouse.functions.numbers import safe_divide
from tillhouse.operators.joins import skew_join
from tillhouse.operators.picking import get_top_n_per_key
from tillhouse.operators.running import sum_after, sum_before, add_running_aggregates
from tillhouse.plans.sales import (
    get_current_products,
    deduplicate_transactions,
    filter_not_null,
    filter_known_products,
    add_amount,
)
from tillhouse.session import materialize

# A product qualifies for a class if higher-ranked products account for less than this percentage of total revenue.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95

# Standard deviations of demand held as safety stock: the z-score for a 95% cycle service level.
SAFETY_FACTOR = 1.645


def rank_weekly_top_products(
    transactions: DataFrame, products: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` best-selling products per store and week, with their rank in the previous week.

    The previous rank covers all of the store's products. It is computed by counting the products that ranked at
    least as high, which avoids a full ranking.
    """
    store_week_keys = ["store_id", "week_start"]
    deduplicated = deduplicate_transactions(
        transactions, ["store_id", "product_id", "quantity"]
    )
    grouped = deduplicated.groupBy(
        "store_id", week_start().alias("week_start"), "product_id"
    )
    weekly_units = materialize(
        filter_known_products(grouped.agg(F.sum("quantity").alias("units")), products),
        "weekly-units",
    )
    top_products = get_top_n_per_key(
        weekly_units, store_week_keys, [desc("units"), "product_id"], top_n
    )

    previous_week = weekly_units.withColumn("week_start", date_add("week_start", 7))
    previous_units = previous_week.join(
        top_products, [*store_week_keys, "product_id"], "left_semi"
    )
    competitors = previous_week.withColumnsRenamed(
        {"product_id": "rival_id", "units": "rival_units"}
    )
    ranks_at_or_above = expr(
        "rival_units > units OR (rival_units = units AND rival_id <= product_id)"
    )
    rank_pairs = skew_join(
        competitors, previous_units, store_week_keys, condition=ranks_at_or_above
    )
    previous_ranks = rank_pairs.groupBy(*store_week_keys, "product_id").agg(
        count("*").cast("int").alias("previous_place")
    )
    ranked = top_products.join(previous_ranks, [*store_week_keys, "product_id"], "left")
    return ranked.select(
        *store_week_keys, "place", "product_id", "units", "previous_place"
    )


def assign_abc_classes(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Rank all products with positive revenue and add their cumulative revenue share and ABC class."""
    revenue = col("revenue")
    revenue_ahead = col("revenue_ahead")
    deduplicated = deduplicate_transactions(transactions, ["product_id", "quantity"])
    product_units = deduplicated.groupBy("product_id").agg(
        F.sum("quantity").alias("quantity")
    )
    product_revenue = add_amount(
        product_units, get_current_products(products, through="price")
    )
    ranked = add_running_aggregates(
        product_revenue.selectExpr("product_id", "amount AS revenue").filter(
            revenue > 0
        ),
        [],
        [-revenue, "product_id"],
        places_ahead=sum_before(lit(1)),
        revenue_ahead=sum_before(revenue),
        revenue_behind=sum_after(revenue),
    )
    total = revenue_ahead + revenue + col("revenue_behind")
    abc_class = when(revenue_ahead * 100 < total * CLASS_A_PERCENT, "A").when(
        revenue_ahead * 100 < total * CLASS_B_PERCENT, "B"
    )
    return ranked.select(
        "product_id",
        revenue.cast("double"),
        (col("places_ahead") + 1).alias("place"),
        safe_divide(revenue_ahead + revenue, total).alias("cumulative_share"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def compute_remaining_stock(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Return each product's latest stock count minus the units sold since, and its first stockout timestamp."""
    current_products = filter_not_null(
        get_current_products(products), "stock", "created_at"
    )
    stock_counts = current_products.select(
        "product_id", "stock", col("created_at").alias("counted_at")
    )
    deduplicated = deduplicate_transactions(transactions, ["product_id", "quantity"])
    sales_since_count = skew_join(
        deduplicated,
        stock_counts,
        ["product_id"],
        condition=col("created_at") >= col("counted_at"),
    )
    units_by_timestamp = sales_since_count.groupBy(
        "product_id", "stock", "created_at"
    ).agg(F.sum("quantity").alias("units"))
    running_totals = add_running_aggregates(
        units_by_timestamp,
        ["product_id"],
        ["created_at"],
        earlier=sum_before(col("units")),
    )
    is_sold_out = col("earlier") + col("units") >= col("stock")
    product_sales = running_totals.groupBy("product_id").agg(
        F.sum("units").alias("units"),
        F.min(when(is_sold_out, col("created_at"))).alias("sold_out_at"),
    )
    return stock_counts.join(product_sales, "product_id", "left").select(
        *stock_counts.columns,
        zeroifnull("units").alias("units_sold"),
        (col("stock") - zeroifnull("units")).alias("units_left"),
        when(col("stock") <= 0, col("counted_at"))
        .otherwise(col("sold_out_at"))
        .alias("ran_out_at"),
    )


def compute_reorder_points(
    transactions: DataFrame,
    products: DataFrame,
    logical_date: date,
    lead_time_days: int = 7,
    lookback_days: int = 28,
) -> DataFrame:
    """Compute the reorder point of each product sold in the ``lookback_days`` before ``logical_date``.

    ``lead_time_days`` is the delivery lead time. Days without sales count as zero demand. They add nothing to the
    sum or the sum of squares, so missing days do not need to be filled.
    """
    is_recent = created_on(
        day_range(
            logical_date - lookback_days * ONE_DAY, get_processing_date(logical_date)
        )
    )
    deduplicated = deduplicate_transactions(
        transactions.filter(is_recent & (col("quantity") > 0)),
        ["product_id", "quantity"],
    )
    daily_units = deduplicated.groupBy("product_id", day_of()).agg(
        F.sum("quantity").cast("decimal(18,0)").alias("units")
    )
    sum_units = F.sum("units")
    sum_squares = F.sum(col("units") * col("units"))
    demand = daily_units.groupBy("product_id").agg(
        (sum_units.cast("double") / lookback_days).alias("daily_demand"),
        (
            sqrt(sum_squares * lookback_days - sum_units * sum_units) / lookback_days
        ).alias("daily_deviation"),
    )
    safety_stock = SAFETY_FACTOR * col("daily_deviation") * sqrt(lit(lead_time_days))
    return filter_known_products(demand, products).withColumns(
        {
            "safety_stock": safety_stock,
            "reorder_point": ceil(col("daily_demand") * lead_time_days + safety_stock),
        }
    )
