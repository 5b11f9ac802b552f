"""Read CSV files with per-file headers and encodings.

Spark's CSV reader supports one header layout and one encoding per call. Here a delivery is a
DataFrame of `file_id`, `file_name` and `file_bytes`, parsed with column expressions, so
heterogeneous files can be read together. Deliveries loaded from a folder also have `byte_count`.
A null `byte_count` marks a large file, which is read from its path in input splits.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloft.errors import LedgerloftError
from ledgerloft.functions.csv_text import (
    decode,
    encoding_name,
    split_fields,
    split_records,
    unquote,
)
from ledgerloft.functions.parsing import marker_to_null
from ledgerloft.operators.skew import (
    repartition_for_parallelism,
    join_lookup,
    repartition_if_small,
)
from ledgerloft.sources.folders import materialize
from ledgerloft.sources.large_csv import read_large_files

CSV_FILE_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.[cC][sS][vV]"}
MAX_WHOLE_FILE_BYTES = 64 << 20
MIN_SHARE_BYTES = 256 << 10


def read_files(
    spark: SparkSession, location: str, max_whole_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Read CSV files recursively. Raise if none are found, since an empty load would truncate a table."""
    binary_files = (
        spark.read.format("binaryFile").options(**CSV_FILE_OPTIONS).load(location)
    )
    if binary_files.select("path").isEmpty():
        raise LedgerloftError(f"there is no CSV file with any content in {location}")
    return to_delivered_files(binary_files, max_whole_bytes)


def to_delivered_files(
    binary_files: DataFrame, max_whole_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Convert a batch or streaming `binaryFile` DataFrame to a delivery with deterministic file IDs."""
    id_cols = [F.xxhash64("path").alias("file_id"), F.col("path").alias("file_name")]
    within_limit = F.col("length") <= max_whole_bytes
    content_cols = [
        F.col("content").alias("file_bytes"),
        F.col("length").alias("byte_count"),
    ]
    loaded_files = binary_files.filter(within_limit).select(*id_cols, *content_cols)
    return loaded_files.unionByName(
        binary_files.filter(~within_limit).select(*id_cols), allowMissingColumns=True
    )


def describe_files(files: DataFrame) -> DataFrame:
    """Return each file's encoding, headers and record counts: total, too few fields and too many fields."""
    field_count = F.when(
        F.col("record_no") > 0, F.size(split_fields(F.col("record_text")))
    )
    field_count_diff = F.col("surplus")
    return (
        _records(files, {})
        .withColumn("surplus", field_count - F.size("headers"))
        .groupBy("file_id", "encoding", "headers")
        .agg(
            F.count(field_count_diff).alias("record_count"),
            F.count_if(field_count_diff < 0).alias("short_records"),
            F.count_if(field_count_diff > 0).alias("long_records"),
        )
    )


def read_records(files: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Parse files into one row per record. `columns` maps CSV headers to output string columns.

    Header matching is exact and case-sensitive. Absent fields and missing-value markers become
    null. Each row also has `file_id`, `file_name`, a 1-based `record_no`, `too_long` (more fields
    than headers), an `other_fields` map for unmapped headers, and the raw `record_text`.
    """
    headers = F.col("headers")
    known_headers = F.lit(list(columns))
    other_indices = F.transform(
        headers,
        lambda header, place: F.when(~F.array_contains(known_headers, header), place),
    )
    layout = {
        "places": F.transform(
            known_headers,
            lambda header: F.array_position(headers, header).cast("int") - 1,
        ),
        "other_places": F.array_compact(other_indices),
    }
    fields = F.transform(
        split_fields(F.col("record_text")), lambda field: marker_to_null(unquote(field))
    )
    other_fields = F.map_from_arrays(
        F.transform("other_places", lambda place: _deduplicate_header(headers, place)),
        F.transform("other_places", lambda place: F.get("fields", place)),
    )
    return (
        _records(files, layout)
        .filter("record_no > 0")
        .withColumn("fields", fields)
        .select(
            "file_id",
            "file_name",
            "record_no",
            *[
                F.expr(f"get(fields, places[{i}])").alias(name)
                for i, name in enumerate(columns.values())
            ],
            (F.size("fields") > F.size(headers)).alias("too_long"),
            other_fields.alias("other_fields"),
            "record_text",
        )
    )


def _records(files: DataFrame, layout: Mapping[str, Column]) -> DataFrame:
    """Return each record with its file's `encoding`, `headers` and the derived `layout` columns.

    The header is record 0. An empty file produces a single row with a null record.
    """
    if "byte_count" not in files.columns:
        return _read_records_from_bytes(repartition_if_small(files, "file_id"), layout)
    size = F.col("byte_count")
    partition_stats = files.groupBy(F.spark_partition_id()).agg(
        F.sum(size).alias("bytes"),
        F.max(size).alias("largest"),
        F.count_if(size.isNull()).alias("unread"),
    )
    stats = partition_stats.agg(
        F.sum("bytes"), F.max("bytes"), F.max("largest"), F.sum("unread")
    ).first()
    total_bytes, max_partition_bytes, max_file_bytes, unread_count = (
        value or 0 for value in stats
    )
    target_bytes = max(
        total_bytes // files.sparkSession.sparkContext.defaultParallelism,
        MIN_SHARE_BYTES,
    )

    # Parsing costs far more than shuffling, so repartition skewed input first: by file, or by
    # record for files larger than the per-core target size. Balanced input is not shuffled.
    small_files = files.filter(size <= target_bytes)
    if max_partition_bytes > 2 * target_bytes:
        small_files = repartition_for_parallelism(small_files, "file_id")
    records = _read_records_from_bytes(small_files, layout)
    if max_file_bytes > target_bytes:
        large_file_records = _read_records_from_bytes(
            files.filter(size > target_bytes), layout
        )
        records = records.unionByName(
            repartition_for_parallelism(large_file_records, "file_id", "record_no")
        )
    if unread_count:
        records = records.unionByName(
            _read_records_from_splits(files.filter(size.isNull()), layout)
        )
    return records


def _read_records_from_bytes(
    files: DataFrame, layout: Mapping[str, Column]
) -> DataFrame:
    file_bytes = F.col("file_bytes")
    split_df = (
        files.withColumn(
            "encoding", encoding_name(F.is_valid_utf8(file_bytes.cast("string")))
        )
        .withColumn("text", decode(file_bytes, F.col("encoding")))
        .select(
            "file_id",
            "file_name",
            "encoding",
            split_records(F.col("text")).alias("records"),
        )
    )
    layout_df = _with_layout(split_df, F.get("records", 0), layout)
    exploded_df = layout_df.select(
        "*", F.posexplode_outer("records").alias("record_no", "record_text")
    )
    return exploded_df.withColumn("record_no", F.col("record_no").cast("long")).drop(
        "records"
    )


def _read_records_from_splits(
    files: DataFrame, layout: Mapping[str, Column]
) -> DataFrame:
    files = files.select("file_id", "file_name")
    # As with any scan, Spark needs the paths on the driver to plan the input splits.
    records = read_large_files(
        files.sparkSession, sorted({row.file_name for row in files.collect()})
    )
    headers_df = files.join(records.filter("record_no = 0"), "file_name")
    layout_df = _with_layout(headers_df, F.col("record_text"), layout).select(
        *files.columns, "headers", *layout
    )
    return join_lookup(records, materialize(layout_df), ["file_name"], "inner")


def _with_layout(
    files: DataFrame, header_record: Column, layout: Mapping[str, Column]
) -> DataFrame:
    headers = F.coalesce(F.transform(split_fields(header_record), unquote), F.array())
    return files.withColumn("headers", headers).withColumns(dict(layout))


def _deduplicate_header(headers: Column, place: Column) -> Column:
    """Return the header at index `place`, suffixed with its 1-based position if it repeats an earlier one."""
    header = F.get(headers, place)
    position = place + 1
    return F.when(F.array_position(headers, header) == position, header).otherwise(
        F.concat_ws("_", header, position.cast("string"))
    )
