"""Helpers for building test tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.plain_sql import get_plain_sql
from tillhouse.schemas import DATE, TIMESTAMP_NTZ, PRICE
from tillhouse.sources.folders import Folder
from tillhouse.sources.inputs import INPUT_SCHEMAS

_PARSERS = {
    TIMESTAMP_NTZ: datetime.fromisoformat,
    DATE: date.fromisoformat,
    PRICE: Decimal,
}


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_arrow_table(
    schema: StructType, rows: Iterable[Sequence | Mapping]
) -> pa.Table:
    """Build a table from tuples or dicts (missing columns are null). Timestamps, dates and prices may be strings."""
    records = [
        (
            dict(row)
            if isinstance(row, Mapping)
            else dict(zip(schema.names, row, strict=True))
        )
        for row in rows
    ]
    for record in records:
        for field in schema:
            if field.dataType in _PARSERS and isinstance(record.get(field.name), str):
                record[field.name] = _PARSERS[field.dataType](record[field.name])
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_data_folder(folder: Path, **tables: Iterable[Sequence | Mapping]) -> str:
    """Write all input tables as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.pop(name, [])), folder / f"{name}.parquet"
        )
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


def open_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def _sort_key(row: Sequence) -> tuple:
    return tuple(
        (value is None, f"{value:.6e}" if isinstance(value, float) else str(value))
        for value in row
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_rows_equal(actual_df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that rows match, including duplicates, ignoring order. Floats are compared with a tolerance."""
    actual_rows = sorted(collect_tuples(actual_df), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        matches = all(
            _values_match(*values)
            for values in zip(actual_row, expected_row, strict=True)
        )
        assert matches, f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(
    actual_df: DataFrame, query: Callable[..., DataFrame], data_dir: str
) -> None:
    """Assert that ``actual_df`` has the same columns and rows as the query's reference SQL run in DuckDB."""
    result = open_duckdb(data_dir).execute(get_plain_sql(query))
    assert actual_df.columns == [column[0] for column in result.description]
    assert_rows_equal(actual_df, result.fetchall())


def list_data_files(folder: str | Path) -> set[Path]:
    return set(Path(folder).rglob("part-*"))


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Simulate large-scale planning: disable auto-broadcast and coalescing, and lower the skew threshold to 16 KB."""
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    for name, value in spark_conf.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in spark_conf:
            spark.conf.unset(name)


def fail_after_moves(monkeypatch: pytest.MonkeyPatch, max_moves: int) -> None:
    """Patch ``Folder.move_to`` to raise ``KeyboardInterrupt`` after ``max_moves`` file or marker moves."""
    original_move = Folder.move_to
    move_counter = count()

    def move_or_raise(folder: Folder, target: Folder) -> None:
        if next(move_counter) >= max_moves:
            raise KeyboardInterrupt
        original_move(folder, target)

    monkeypatch.setattr(Folder, "move_to", move_or_raise)
