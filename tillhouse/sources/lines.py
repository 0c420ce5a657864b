"""Record assembly for CSV files that are too large for one task.

Spark splits these files into blocks and reads their lines in parallel. Most lines are already complete records. The few
that open or close a quoted field delimit multiline records, and only those records are reassembled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    greatest,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tillhouse.functions.csv_fields import has_unclosed_quote, is_complete_record
from tillhouse.operators.joins import skew_join
from tillhouse.operators.running import max_before, sum_before, add_running_aggregates
from tillhouse.session import materialize

_FILE, _LINE = ["file_path"], ["line_no"]


def assemble_records(scan_df: DataFrame) -> DataFrame:
    """Return each record's ``file_path``, ``record_no`` and ``record_text``, matching ``split_file`` on a whole file.

    ``scan_df`` must come directly from Spark's text reader, with line feed as the only line separator.
    """
    lines_df = _numbered(scan_df)
    line_no = col("line_no")
    last_line_no = col("last_line_no")
    lines_df = skew_join(
        lines_df, _find_multiline_spans(lines_df), [*_FILE, *_LINE], "left"
    )
    lines_df = add_running_aggregates(
        lines_df,
        _FILE,
        _LINE,
        reach=max_before(last_line_no),
        continued=sum_before(last_line_no - line_no),
    )
    lines_df = lines_df.withColumn(
        "record_no", greatest(line_no, "reach") - col("continued")
    )
    is_single_line = last_line_no.isNull() & (zeroifnull("reach") < line_no)
    sorted_lines = sort_array(collect_list(struct(line_no, "text"))).text
    multiline_df = (
        lines_df.filter(~is_single_line)
        .groupBy(*_FILE, "record_no")
        .agg(concat_ws("\n", sorted_lines).alias("text"))
    )
    return (
        lines_df.filter(is_single_line)
        .select(*multiline_df.columns)
        .union(multiline_df)
        .withColumnRenamed("text", "record_text")
    )


def _numbered(scan_df: DataFrame) -> DataFrame:
    """Return each line's ``file_path``, ``line_no`` and ``text``. One task reads each block, so its IDs are consecutive."""
    position_exprs = (
        "_metadata.file_path",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS id",
    )
    lines_df = materialize(
        scan_df.selectExpr(*position_exprs, "value AS text"), "lines"
    )
    block_keys = [*_FILE, "block"]
    blocks_df = lines_df.groupBy(*block_keys).agg(
        F.max("id").alias("last_id"), count("*").alias("count")
    )
    offset = F.sum("count").over(Window.partitionBy(*_FILE).orderBy("block")) - col(
        "last_id"
    )
    offsets_df = materialize(
        blocks_df.select(*block_keys, offset.alias("shift")), "blocks"
    )
    return skew_join(lines_df, offsets_df, block_keys).selectExpr(
        *_FILE, "id + shift AS line_no", "text"
    )


def _find_multiline_spans(lines_df: DataFrame) -> DataFrame:
    """Return the ``file_path``, first ``line_no`` and ``last_line_no`` of each multiline record.

    A *boundary* is a line that an already open quoted field cannot continue past, which includes any line that opens
    one. A record spans from a boundary that opens a quoted field to the next boundary, provided it closes it properly.
    """
    text = col("text")
    boundary_index = col("place")
    continuation = concat(lit('"'), text)
    boundaries_df = lines_df.filter(
        text.contains('"') & ~has_unclosed_quote(continuation)
    )
    boundaries_df = boundaries_df.select(
        *_FILE,
        *_LINE,
        has_unclosed_quote(text).alias("opens"),
        is_complete_record(continuation).alias("closes"),
    )
    prev_boundary = max_before(struct(*_LINE, "opens"))
    boundaries_df = add_running_aggregates(
        boundaries_df, _FILE, _LINE, place=sum_before(lit(1)), previous=prev_boundary
    )
    # A line that ends a record cannot also start one, so in a run of candidate end lines only every other one is valid.
    is_candidate_end = coalesce(col("closes") & col("previous.opens"), lit(False))
    boundaries_df = add_running_aggregates(
        boundaries_df,
        _FILE,
        _LINE,
        chain_start=max_before(when(~is_candidate_end, boundary_index)),
    )
    end_lines_df = boundaries_df.filter(
        is_candidate_end & ((boundary_index - col("chain_start")) % 2 == 1)
    )
    return materialize(
        end_lines_df.selectExpr(*_FILE, "previous.line_no", "line_no AS last_line_no"),
        "spans",
    )
