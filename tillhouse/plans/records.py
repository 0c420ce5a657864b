"""Parsing of landed CSV records into typed rows, with a rejection reason for invalid records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, get, inline, size, struct, when

from tillhouse.functions.csv_fields import normalize_format, split_record, parse_value
from tillhouse.schemas import STRING, SourceTable
from tillhouse.sources.landing import LANDING_PREFIX

HEADER_RECORD_NO = 1


def is_landed_for(table: SourceTable) -> Column:
    return col("file_path").startswith(f"{LANDING_PREFIX}/{table.name}/")


def filter_table_records(records: DataFrame, table: SourceTable) -> DataFrame:
    """Return the records, including headers, from the landing files of ``table``."""
    return records.filter(is_landed_for(table))


def parse_records(
    records: DataFrame, table: SourceTable, forgiving: bool = False
) -> DataFrame:
    """Parse the table's data records, adding its typed columns and a ``problem`` column.

    ``problem`` is null for a valid record, ``shape`` for malformed quoting or a wrong field count, and otherwise
    the name of the first column that fails to parse. Valid records have a null ``record_text``, and invalid
    records have null typed columns. ``forgiving`` also accepts values that ``normalize_format`` can repair.
    """
    data_records = filter_table_records(records, table).filter(
        col("record_no") != HEADER_RECORD_NO
    )
    tokenized = data_records.withColumn("_fields", split_record(col("record_text")))
    raw_values = {
        field: get("_fields", position) for position, field in enumerate(table.schema)
    }
    normalized = (
        {
            field: normalize_format(text, field.dataType)
            for field, text in raw_values.items()
        }
        if forgiving
        else raw_values
    )
    typed = tokenized.withColumns(
        {
            field.name: parse_value(text, field.dataType)
            for field, text in normalized.items()
        }
    )
    problem = when(
        col("_fields").isNull() | (size("_fields") != len(table.schema)), "shape"
    )
    for field, text in raw_values.items():
        if field.dataType != STRING:
            problem = problem.when(col(field.name).isNull() & (text != ""), field.name)
    # The generator is an optimizer barrier: parsing runs once instead of being inlined into every downstream filter.
    parsed = typed.select(
        *records.columns,
        inline(array(struct(problem.alias("problem"), *table.schema.names))),
    )
    is_valid = col("problem").isNull()
    values = {name: when(is_valid, col(name)) for name in table.schema.names}
    return parsed.withColumns(
        {**values, "record_text": when(~is_valid, col("record_text"))}
    )


def filter_valid_records(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("problem").isNull())


def filter_invalid_records(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("problem").isNotNull())
