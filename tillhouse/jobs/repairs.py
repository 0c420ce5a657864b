"""Partition repairs: restatement for corrections or late-arriving transactions, deduplication and file compaction."""

from __future__ import annotations

import math
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, datediff, expr, struct, xxhash64

from tillhouse.functions.dates import created_on, day_of
from tillhouse.operators.days import get_distinct_days
from tillhouse.operators.joins import skew_join
from tillhouse.operators.layout import DayPartitioner, lookup_by_day
from tillhouse.plans.fact import build_fact, compute_fact_measures, should_join_by_day
from tillhouse.plans.marts import store_figures
from tillhouse.schemas import DATE, DOUBLE, STRING, LONG, columns, create_empty_df
from tillhouse.session import materialize
from tillhouse.sources.rewrites import rewrite_days
from tillhouse.sources.tables import DayPartitionedTable
from tillhouse.warehouse import Warehouse


def is_late() -> Column:
    """Match transactions that arrived after their day's run, which starts at 00:00 on day D+2."""
    return datediff(day_of("arrived_at"), day_of()) >= 2


def get_daily_store_sales_table(warehouse: Warehouse) -> DayPartitionedTable:
    """Return the daily store sales table. Stores are keyed by id only, so a renamed store is not duplicated."""
    schema = columns(store_id=STRING, date=DATE, total_penjualan=DOUBLE)
    return DayPartitionedTable(
        warehouse.root / "daily_store_sales", schema, "date", small_days=True
    )


def rebuild_fact(
    transactions: DataFrame,
    products: DataFrame,
    warehouse: Warehouse,
    days: list[date] | None = None,
) -> None:
    """Overwrite the fact partitions for ``days`` (default: all); a day with no remaining transactions is emptied."""
    if days is not None:
        transactions = transactions.filter(created_on(days))
    warehouse.fact.create()
    join_by_day = should_join_by_day(transactions, products)
    warehouse.fact.replace(
        build_fact(transactions, products, by_day=join_by_day),
        days,
        grouped=join_by_day,
    )


def publish_store_sales(
    transactions: DataFrame,
    products: DataFrame,
    warehouse: Warehouse,
    days: list[date] | None = None,
) -> None:
    """Overwrite the fact partitions for ``days`` (default: all), then recompute their store sales from the fact table."""
    rebuild_fact(transactions, products, warehouse, days)
    get_daily_store_sales_table(warehouse).replace(
        store_figures(compute_fact_measures(warehouse.fact.read(days))), days
    )


def restate_late_days(
    transactions: DataFrame, products: DataFrame, warehouse: Warehouse
) -> list[date]:
    """Rebuild only the partitions with late-arriving transactions and return their dates."""
    days = get_distinct_days(transactions.filter(is_late()), day_of())
    if days:
        publish_store_sales(transactions, products, warehouse, days)
    return days


def remove_repeats(table: DayPartitionedTable) -> list[date | None]:
    """Remove exact duplicate rows, rewriting only the affected partitions, and return their dates.

    Candidates are found by row hash, then verified by comparing the full rows for one duplicate hash per day.
    The entire partition is compared only if that match turns out to be a hash collision.
    """
    partition_col = col(table.partition)
    row_hash = xxhash64(*table.schema.names)

    def find_duplicates(df: DataFrame) -> DataFrame:
        return df.groupBy(*df.columns).count().filter(col("count") > 1)

    def find_days_with_duplicates() -> DataFrame:
        duplicate_hashes = find_duplicates(
            table.read().select(partition_col, row_hash.alias("digest"))
        )
        hash_by_day = dict(
            duplicate_hashes.groupBy(partition_col).agg(F.min("digest")).collect()
        )
        confirmed = find_duplicates(
            table.read(hash_by_day).filter(
                row_hash == lookup_by_day(partition_col, hash_by_day)
            )
        )
        confirmed = materialize(confirmed.select(partition_col), "days-with-copies")
        return confirmed.union(
            find_duplicates(
                table.read(
                    hash_by_day.keys()
                    - set(get_distinct_days(confirmed, partition_col))
                )
            ).select(partition_col)
        )

    def deduplicate_days(days: list[date | None]) -> DataFrame:
        df = table.read(days)
        return DayPartitioner(df, partition_col, df.columns).distinct(df)

    return rewrite_days(
        table, find_days_with_duplicates, deduplicate_days, grouped=True
    )


def count_files_per_day(table: DayPartitionedTable) -> DataFrame:
    """Return the number of data ``files`` and ``rows`` in each day partition."""
    if not table.stored_days():
        return create_empty_df(
            table.spark, columns(**{table.partition: DATE}, files=LONG, rows=LONG)
        )
    file_row_counts = (
        table.read_with_places().groupBy(table.partition, "file_name").count()
    )
    return file_row_counts.groupBy(table.partition).agg(
        count("*").alias("files"), F.sum("count").alias("rows")
    )


def compact(
    table: DayPartitionedTable, rows_per_file: int = 1_000_000
) -> list[date | None]:
    """Compact partitions that have more files than needed into the fewest possible, and return their dates.

    A row's output file is derived from its index in the input file plus the row counts of the preceding files, so
    all but one of a partition's output files are full. Each file is written by a separate task.
    """
    table = table.at(table.folder)
    table.rows_per_file, file_key_cols = rows_per_file, [table.partition, "file_name"]

    def find_fragmented_days() -> DataFrame:
        return count_files_per_day(table).filter(
            col("files") > ceil(col("rows") / rows_per_file)
        )

    def repartition_by_output_file(days: list[date | None]) -> DataFrame:
        df = table.read_with_places(days)
        row_offset = F.sum("count").over(
            Window.partitionBy(table.partition).orderBy("file_name")
        ) - col("count")
        offsets = (
            df.groupBy(*file_key_cols)
            .count()
            .select(
                struct(*file_key_cols).alias("file"),
                "count",
                row_offset.alias("before"),
            )
        )
        # If Spark only detects at runtime that the offsets are small, it assigns all the largest files to one task.
        offsets = materialize(offsets, "file-offsets")
        rows_per_day = dict(
            offsets.groupBy(f"file.{table.partition}").sum("count").collect()
        )
        *first_file_ids, num_files = accumulate(
            (
                math.ceil(row_count / rows_per_file)
                for row_count in rows_per_day.values()
            ),
            initial=0,
        )
        first_file_id = lookup_by_day(
            col(table.partition), dict(zip(rows_per_day, first_file_ids, strict=True))
        )
        output_file_id = first_file_id + expr(
            f"(before + row_index) div {rows_per_file}"
        )
        with_offsets = skew_join(
            df.withColumn("file", struct(*file_key_cols)),
            offsets.drop("count"),
            ["file"],
        )
        with_file_ids = with_offsets.select(
            *table.schema.names, output_file_id.cast("int").alias("new_file")
        )
        return with_file_ids.repartitionById(num_files, "new_file")

    return rewrite_days(
        table, find_fragmented_days, repartition_by_output_file, grouped=True
    )
