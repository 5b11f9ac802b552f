"""Read and write Parquet datasets that are globally sorted when read in file name order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloft.session import get_shuffle_partitions
from ledgerloft.sources.datasets import create_small_df

# Spark zero-pads part numbers to five digits, so names sort in numeric order up to this many files.
MAX_FILES = 100_000


def write_sorted(df: DataFrame, sort_cols: Sequence[Column], location: str) -> None:
    """Write `df` to a new folder in parallel, with one sorted file per range partition."""
    num_partitions = min(get_shuffle_partitions(df.sparkSession), MAX_FILES)
    sorted_df = df.repartitionByRange(num_partitions, *sort_cols).sortWithinPartitions(
        *sort_cols
    )
    sorted_df.write.option("maxRecordsPerFile", 0).parquet(location)


def read_with_row_numbers(
    spark: SparkSession, location: str, row_number_col: str
) -> DataFrame:
    """Read the output of `write_sorted`, adding a 1-based global row number as `row_number_col`.

    The row number is the position within the file plus the row counts of all preceding files. This
    avoids shuffling the rows and needs only one count per file, for at most `MAX_FILES` files.
    """
    stored_df = spark.read.parquet(location)
    indexed_df = stored_df.select(
        "*",
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
    offsets, offset = [], 1
    for file_name, row_count in sorted(indexed_df.groupBy("_file").count().collect()):
        offsets.append((file_name, offset))
        offset += row_count
    joined_df = indexed_df.join(
        F.broadcast(create_small_df(spark, offsets, "_file string, _start long")),
        "_file",
    )
    return joined_df.select(
        (F.col("_start") + F.col("_row")).alias(row_number_col), *stored_df.columns
    )
