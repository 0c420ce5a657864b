"""Tests for reading records from large landing files. All files, including the corrupt ones, are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.corner_shop import DAY
from tests.helpers import as_if_large, assert_rows_equal, collect_tuples
from tillhouse.schemas import CUSTOMERS
from tillhouse.sources.folders import Folder
from tillhouse.sources.landing import LandingTable


@pytest.fixture
def landing(spark, tmp_path):
    return LandingTable(Folder(spark, tmp_path / "customers"), CUSTOMERS.schema)


@pytest.fixture
def small_blocks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.fixture
def many_tasks(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    with as_if_large(spark):
        yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def test_large_file_is_split_across_partitions(landing, many_tasks):
    texts = [
        f'C{n},"two\nlines",,' if n % 10 == 0 else f"C{n},{'x' * 100},,"
        for n in range(60_000)
    ]
    (landing.folder / f"created_date={DAY}").write_file("large.csv", "\n".join(texts))
    (landing.folder / f"created_date={DAY}").write_file("small.csv", "h\n")
    records = landing.records()

    assert_rows_equal(
        records.select("record_no", "record_text"),
        [*enumerate(texts, start=1), (1, "h")],
    )
    assert (
        records.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < len(texts) / 2
    )


def test_split_reads_match_whole_file_reads(landing, small_blocks, monkeypatch):
    rng = random.Random(1)
    fragments = ['"', '"', '""', ",", "\n", "\n", "\n", "\r", "é", "word", ',"', '",']
    files = [
        "",
        "\n",
        "\n\na",
        '"',
        '"\n',
        'a,"b\n\nc"',
        'a,"b\nc\n',
        '"\n' * 20_001,
        'a,"\r\n"\r\n',
    ]
    files += [
        "".join(rng.choices(fragments, k=size)) for size in (10, 100, 30_000, 60_000)
    ]
    for number, content in enumerate(files):
        (landing.folder / f"created_date={DAY}").write_file(f"{number}.csv", content)
    whole_file_records = collect_tuples(landing.records())

    monkeypatch.setattr(LandingTable, "whole_file_bytes", 0)
    assert_rows_equal(landing.records(), whole_file_records)
