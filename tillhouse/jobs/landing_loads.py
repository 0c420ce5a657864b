"""Load CSV files landed by upstream systems, with three policies for handling invalid records.

All loads are idempotent: records that are already stored are skipped on reruns.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from tillhouse.functions.numbers import sum_or_zero
from tillhouse.operators.joins import skew_join
from tillhouse.operators.picking import get_first_per_key
from tillhouse.operators.stacking import union_with_label
from tillhouse.plans.records import (
    HEADER_RECORD_NO,
    filter_invalid_records,
    filter_valid_records,
    parse_records,
    filter_table_records,
)
from tillhouse.plans.sales import filter_not_null
from tillhouse.schemas import SOURCE_TABLES, TRANSACTIONS, SourceTable
from tillhouse.session import cached, run_in_parallel, materialize
from tillhouse.sources.folders import Folder
from tillhouse.sources.landing import LANDING_PREFIX, LandingTable, parse_folder_day
from tillhouse.sources.tables import Days
from tillhouse.warehouse import Warehouse

LOAD_POLICIES = ("strict", "quarantine")


def load_folders(
    root: Folder,
    warehouse: Warehouse,
    days: Days | None,
    policy: str,
    tables: Sequence[SourceTable] = SOURCE_TABLES,
) -> DataFrame:
    """Stage the CSV files that lie in ``root/staging/<table>/created_date=<day>``, and leave them as they are.

    ``strict`` rejects a file for one bad record; ``quarantine`` sets only that record aside. Returns the
    ``table_name``, ``file_path`` and ``bad_count`` of the files that have bad records.
    """
    if policy not in LOAD_POLICIES:
        raise ValueError(
            f"unknown policy {policy!r}; choose from {', '.join(LOAD_POLICIES)}"
        )

    def load_table(table: SourceTable) -> DataFrame:
        records = LandingTable(
            root / LANDING_PREFIX / table.name, table.schema
        ).records(days)
        if policy == "strict":
            return (
                load_whole_files(records, warehouse, table)
                .filter("NOT loaded")
                .select("file_path", "bad_count")
            )
        load_with_quarantine(records, warehouse, table)
        quarantined = (
            warehouse.quarantine(table)
            .read()
            .filter(lit(True) if days is None else parse_folder_day().isin(*days))
        )
        return quarantined.groupBy("file_path").agg(count("*").alias("bad_count"))

    reports = run_in_parallel(
        warehouse.spark, [partial(load_table, table) for table in tables]
    )
    return union_with_label(
        {table.name: report for table, report in zip(tables, reports, strict=True)}
    )


def archive_records(records: DataFrame, warehouse: Warehouse) -> None:
    """Archive raw landed records unchanged, partitioned by landing folder date."""
    with_partition = records.withColumn(
        warehouse.landed_records.partition, parse_folder_day()
    )
    warehouse.landed_records.append_new_by_day(
        with_partition, ["file_path", "record_id"]
    )


def load_with_quarantine(
    records: DataFrame, warehouse: Warehouse, table: SourceTable
) -> None:
    """Stage the valid records of ``table`` and quarantine the invalid ones with their validation errors."""
    with cached(parse_records(records, table)) as parsed:
        write_parsed_records(parsed, warehouse, table)


def write_parsed_records(
    parsed: DataFrame, warehouse: Warehouse, table: SourceTable
) -> None:
    """Write the output of ``parse_records``: valid records to staging and invalid records to quarantine."""
    run_in_parallel(
        warehouse.spark,
        [
            lambda: warehouse.staging(table).append_records(
                filter_valid_records(parsed)
            ),
            lambda: warehouse.quarantine(table).append_new(
                filter_invalid_records(parsed), ["file_path", "record_id"]
            ),
        ],
    )


def release_from_quarantine(warehouse: Warehouse, table: SourceTable) -> None:
    """Stage the quarantined records that pass lenient parsing. They remain in quarantine as an audit trail."""
    reparsed = parse_records(
        warehouse.quarantine(table).read().drop("problem"), table, forgiving=True
    )
    warehouse.staging(table).append_records(filter_valid_records(reparsed))


def load_whole_files(
    records: DataFrame, warehouse: Warehouse, table: SourceTable
) -> DataFrame:
    """Stage the files of ``table`` that have no invalid records, and return each file's validation result."""
    headers = filter_table_records(records, table).filter(
        col("record_no") == HEADER_RECORD_NO
    )
    with cached(parse_records(records, table).drop("record_text")) as parsed:
        by_file = parsed.unionByName(headers, allowMissingColumns=True).groupBy(
            "file_path"
        )
        file_results = by_file.agg(
            count_if(col("record_no") != HEADER_RECORD_NO).alias("record_count"),
            count("problem").alias("bad_count"),
            F.min(when(col("problem").isNotNull(), col("record_no"))).alias(
                "first_bad_record_no"
            ),
            (count("problem") == 0).alias("loaded"),
        )
        file_results = materialize(file_results, "file-verdicts")
        accepted = skew_join(
            parsed,
            file_results.filter("NOT loaded").select("file_path"),
            ["file_path"],
            "left_anti",
        )
        warehouse.staging(table).append_records(accepted)
    return file_results


def with_staged_totals(file_results: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add the staged row count and total quantity to each transaction file's validation result."""
    staged_by_file = warehouse.staging(TRANSACTIONS).read().groupBy("file_path")
    totals = staged_by_file.agg(
        count("*").alias("staged_rows"),
        sum_or_zero("quantity").alias("staged_quantity"),
    )
    return file_results.join(totals, "file_path", "left").fillna(
        0, ["staged_rows", "staged_quantity"]
    )


def merge_by_key(records: DataFrame, warehouse: Warehouse, table: SourceTable) -> None:
    """Insert the first valid record for each key not yet in staging, without rewriting any files.

    A landed duplicate may have a different timestamp than the stored row, so keys are checked across all partitions.
    """
    keyed_records = filter_not_null(
        filter_valid_records(parse_records(records, table)), table.key
    )
    warehouse.staging(table).append_new(
        get_first_per_key(keyed_records, [table.key], ["record_id"]), [table.key]
    )
