"""Read CSV files that are too large for one task, using the same parsing rules as whole-file reads.

Spark cannot split a CSV file with multiline quoted fields, because a task cannot tell whether its
first line starts inside quotes. This module splits the files as plain text instead. Each split
counts its records for both initial quote states, and the preceding splits determine which applies.
Lines after a split's last unescaped quote (its tail) are quoted only if another such quote follows.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerloft.functions.csv_text import (
    decode,
    encoding_name,
    ends_in_quotes,
    has_unescaped_quote,
)
from ledgerloft.functions.numbers import flag
from ledgerloft.sources.folders import materialize

_SPLIT_KEYS = ["file_name", "split_start"]


def read_large_files(spark: SparkSession, file_names: Sequence[str]) -> DataFrame:
    """Return `file_name`, `encoding`, `record_no` and `record_text` per record. The header is record 0."""
    lines = materialize(_count_within_splits(_read_lines(spark, file_names)))
    in_quotes = F.when(F.col("in_tail"), F.col("tail_quoted")).otherwise(
        _starts_in_quotes(F.col("opens_quoted"))
    )
    numbered_df = lines.join(_compute_split_offsets(lines), _SPLIT_KEYS).withColumns(
        {
            "record_no": F.col("records_before") + _count_record_starts() - 1,
            "is_whole": (in_quotes == 0) & (F.col("flips") == 0),
            "text": decode(F.col("data"), F.col("encoding")),
        }
    )
    record_keys = ["file_name", "encoding", "record_no"]
    single_line_df = numbered_df.filter("is_whole AND has_text").select(
        *record_keys, "text"
    )
    parts = F.sort_array(F.collect_list(F.struct("split_start", "line", "text")))[
        "text"
    ]
    multiline_df = (
        numbered_df.filter("NOT is_whole")
        .groupBy(*record_keys)
        .agg(F.array_join(parts, "\n").alias("text"))
    )
    text = F.regexp_replace("text", r"\r\z", "")
    return single_line_df.unionByName(multiline_df).select(
        *record_keys, text.alias("record_text")
    )


def _read_lines(spark: SparkSession, file_names: Sequence[str]) -> DataFrame:
    """Read lines with their effect on the quote state: `resets` clears it, then `flips` toggles it."""
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", name) for name in file_names]
    text = F.decode(F.col("value").cast("binary"), "ISO-8859-1")
    return spark.read.text(escaped_paths, lineSep="\n").select(
        F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        ),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("line"),
        F.col("value").cast("binary").alias("data"),
        (ends_in_quotes(text) == ends_in_quotes(F.concat(F.lit('"'), text))).alias(
            "resets"
        ),
        flag(ends_in_quotes(text)).alias("flips"),
        has_unescaped_quote(text).alias("has_lone_quote"),
        (~F.col("value").isin("", "\r")).alias("has_text"),
    )


def _count_within_splits(lines: DataFrame) -> DataFrame:
    window = (
        Window.partitionBy(*_SPLIT_KEYS)
        .orderBy("line")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    has_text = F.col("has_text")
    in_tail = F.col("in_tail")
    counts = [
        F.count_if(has_text & ~in_tail & (_starts_in_quotes(F.lit(state)) == 0)).over(
            window
        )
        for state in (0, 1)
    ]
    count_cols = {
        "records_if": F.array(*counts),
        "tail_lines": F.count_if(has_text & in_tail).over(window),
    }
    return _with_quote_state(lines, window).withColumns(count_cols)


def _compute_split_offsets(lines: DataFrame) -> DataFrame:
    """Compute each split's quote state, record offset and file encoding, treating the split as one line."""
    splits = lines.groupBy(*_SPLIT_KEYS).agg(
        *[
            F.max(name).alias(name)
            for name in ("resets", "has_lone_quote", "records_if", "tail_lines")
        ],
        (
            F.sum("flips")
            - F.max(F.when(F.col("resets"), F.col("earlier_flips")).otherwise(0))
        ).alias("flips"),
        F.bool_and(F.is_valid_utf8(F.col("data").cast("string"))).alias("is_utf8"),
    )
    file_window = Window.partitionBy("file_name")
    ordered_window = file_window.orderBy("split_start")
    opens_quoted = F.when(F.col("in_tail"), 0).otherwise(_starts_in_quotes(F.lit(0)))
    splits = _with_quote_state(splits, ordered_window).withColumn(
        "opens_quoted", opens_quoted
    )
    splits = splits.withColumn(
        "tail_quoted", F.lead("opens_quoted", 1, 0).over(ordered_window)
    )
    offset = (
        F.sum(_count_record_starts()).over(ordered_window) - _count_record_starts()
    ).alias("records_before")
    encoding = encoding_name(F.bool_and("is_utf8").over(file_window)).alias("encoding")
    return materialize(
        splits.select(*_SPLIT_KEYS, "opens_quoted", "tail_quoted", offset, encoding)
    )


def _with_quote_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    in_tail = F.count_if("has_lone_quote").over(preceding_window) == F.count_if(
        "has_lone_quote"
    ).over(full_window)
    earlier_flips = F.zeroifnull(F.sum("flips").over(preceding_window))
    df = df.withColumns({"earlier_flips": earlier_flips, "in_tail": in_tail})
    return df.withColumn(
        "void_flips",
        F.max(F.when(F.col("resets"), F.col("earlier_flips"))).over(preceding_window),
    )


def _starts_in_quotes(initial_state: Column) -> Column:
    """Return 1 if a row starts inside quotes, otherwise 0."""
    return (
        (F.col("earlier_flips") - F.coalesce("void_flips", initial_state))
        .bitwiseAND(1)
        .cast("int")
    )


def _count_record_starts() -> Column:
    return F.get("records_if", F.col("opens_quoted")) + (
        1 - F.col("tail_quoted")
    ) * F.col("tail_lines")
