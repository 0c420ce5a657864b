"""File-level checks on the landing folders, run before loading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    lit,
    map_from_arrays,
    nullif,
    octet_length,
    split_part,
    try_element_at,
)

from tillhouse.functions.numbers import row_checksum
from tillhouse.operators.joins import skew_join
from tillhouse.plans.records import HEADER_RECORD_NO
from tillhouse.schemas import SOURCE_TABLES
from tillhouse.session import materialize


def build_file_inventory(records: DataFrame) -> DataFrame:
    """List each file's size, whether its header matches the table schema, and which file it duplicates (``copy_of``).

    Loads read fields by position, so a changed header is the only sign of swapped columns. Files are compared by
    size and a checksum over their numbered records; among duplicates, the first by path is treated as the original.
    """
    headers_by_table = map_from_arrays(
        lit([table.name for table in SOURCE_TABLES]),
        lit([",".join(table.schema.names) for table in SOURCE_TABLES]),
    )
    expected_header = try_element_at(
        headers_by_table, split_part("file_path", lit("/"), lit(2))
    )
    is_header = col("record_no") == HEADER_RECORD_NO
    files = records.groupBy("file_path").agg(
        count_if(~is_header).alias("record_count"),
        F.sum(octet_length("record_text")).alias("text_bytes"),
        bool_or(is_header & col("record_text").eqNullSafe(expected_header)).alias(
            "header_matches"
        ),
        F.sum(row_checksum("record_no", "record_text")).alias("checksum"),
    )
    files = materialize(files, "landed-files")
    fingerprint_cols = ["record_count", "text_bytes", "checksum"]
    with_original = skew_join(
        files,
        files.groupBy(*fingerprint_cols).agg(F.min("file_path").alias("original")),
        fingerprint_cols,
    )
    return with_original.withColumn("copy_of", nullif("original", "file_path")).drop(
        "checksum", "original"
    )
