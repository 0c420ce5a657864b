"""Identity resolution: linking customer accounts that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, zeroifnull

from tillhouse.functions.text import normalize_label
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.joins import skew_join


def resolve_identities(customers: DataFrame, max_accounts: int = 10) -> DataFrame:
    """Group accounts linked directly or transitively by any email address they have ever shared.

    An address used by more than ``max_accounts`` accounts is treated as a point-of-sale placeholder and ignored.
    Each group's id is its lowest customer id.
    """
    normalized = customers.select(
        "customer_id", normalize_label("email").alias("address")
    )
    emails = normalized.filter(col("address").contains("@")).distinct()
    email_stats = emails.groupBy("address").agg(
        F.min("customer_id").alias("first_holder"), count("*").alias("accounts")
    )
    edges = skew_join(
        emails,
        email_stats.filter(col("accounts").between(2, max_accounts)),
        ["address"],
    )

    components = find_connected_components(
        edges.select("customer_id", "first_holder")
    ).toDF("customer_id", "lowest")
    group_counts = components.groupBy(col("lowest").alias("group_id")).agg(
        count("*").alias("others")
    )
    accounts = (
        customers.select("customer_id")
        .distinct()
        .join(components, "customer_id", "left")
    )
    account_groups = accounts.select(
        "customer_id", coalesce("lowest", "customer_id").alias("group_id")
    )
    with_counts = skew_join(account_groups, group_counts, ["group_id"], "left")
    return with_counts.select(
        "customer_id", "group_id", (zeroifnull("others") + 1).alias("group_size")
    )
