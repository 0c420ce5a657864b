"""The landing zone between the source and staging, with one directory of CSV files per table and day."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameReader, DataFrameWriter
from pyspark.sql.functions import col, concat, lit, posexplode, regexp_extract

from tillhouse.functions.csv_fields import split_file
from tillhouse.schemas import create_empty_df
from tillhouse.sources.inputs import LANDING_RECORDS_SCHEMA
from tillhouse.sources.lines import assemble_records
from tillhouse.sources.tables import Days, DayPartitionedTable

LANDING_PREFIX = "staging"

# RFC 4180 with a header. Null is written as an empty field and an empty string as a pair of quotes.
_CSV_OPTIONS = {
    "header": True,
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def landing_path(table_name: Column, day: Column) -> Column:
    """Build the landing partition path for a table and day, relative to the warehouse root."""
    return concat(
        lit(f"{LANDING_PREFIX}/"), table_name, lit("/created_date="), day.cast("string")
    )


def parse_folder_day(file_path: Column | str = "file_path") -> Column:
    """Extract the partition date from a landing file path, or null if it has no valid date."""
    return regexp_extract(
        file_path, r"/created_date=(?!0000)([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1
    ).try_cast("date")


class LandingTable(DayPartitionedTable):
    """A day-partitioned CSV table. Values round-trip exactly; a malformed record fails the read."""

    # Multiline CSV files are not splittable (each is read by a single task), so keep them small.
    rows_per_file = 1_000_000
    compression = "none"
    # By default, Spark does not split files up to this size anyway.
    whole_file_bytes = 4 << 20

    def records(self, days: Days | None = None) -> DataFrame:
        """Read unparsed records from all files under the partitions for ``days``, including externally written files.

        Files up to ``whole_file_bytes`` are read whole, which avoids a shuffle; larger files are split across
        tasks. ``record_id`` is the record's number within its file.
        """
        paths = [folder.path for folder in self.partitions(days)]
        if not paths:
            return create_empty_df(self.spark, LANDING_RECORDS_SCHEMA)
        is_small = col("_metadata.file_size") <= self.whole_file_bytes
        small_files_df = self.spark.read.text(
            paths, wholetext=True, recursiveFileLookup=True
        ).filter(is_small)
        exploded_df = small_files_df.select(
            "_metadata.file_path",
            posexplode(split_file(col("value"))).alias("place", "text"),
        )
        records_df = exploded_df.selectExpr(
            "file_path", "place + 1L AS record_no", "text AS record_text"
        )
        lines_df = self.spark.read.text(
            paths, lineSep="\n", recursiveFileLookup=True
        ).filter(~is_small)
        if not lines_df.isEmpty():
            records_df = records_df.unionByName(assemble_records(lines_df))
        path_suffix = regexp_extract("file_path", f".*(/{self.partition}=.*)", 1)
        file_path = concat(
            lit(f"{LANDING_PREFIX}/{self.folder.name}"), path_suffix
        ).alias("file_path")
        return records_df.select(
            col("record_no").alias("record_id"), file_path, "record_no", "record_text"
        )

    def _reader(self) -> DataFrameReader:
        # Spark distinguishes an empty field from a quoted empty string only if nullValue is set, and reads any
        # string equal to it as null. A random sentinel avoids collisions with real data.
        strict_options = {
            "mode": "FAILFAST",
            "enforceSchema": False,
            "unescapedQuoteHandling": "RAISE_ERROR",
        }
        return (
            super()
            ._reader()
            .format("csv")
            .options(
                **_CSV_OPTIONS, **strict_options, multiLine=True, nullValue=uuid4().hex
            )
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return super()._writer(df).format("csv").options(**_CSV_OPTIONS)
