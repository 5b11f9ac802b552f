"""File stream sources and a `foreachBatch` runner for exactly-once writes.

On restart, Spark replays the last unfinished micro-batch. Each table commits the batch id atomically
with its rows, so the retry writes only what is missing.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from ledgerloft.sources.csv_files import CSV_FILE_OPTIONS, to_delivered_files
from ledgerloft.sources.folders import short_lived_steps
from ledgerloft.sources.tables import BatchId

_BINARY_FILE_COLUMNS = (
    "path string, modificationTime timestamp, length long, content binary"
)


@dataclass(frozen=True)
class Schedule:
    """A stream's checkpoint location and trigger interval, such as `1 minute`.

    Without an interval, the stream processes all available input and then stops.
    """

    checkpoint: str
    interval: str | None = None


def read_parquet_stream(
    spark: SparkSession,
    location: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from the Parquet files in a directory, using an explicit schema."""
    return (
        _create_stream_reader(spark, files_per_batch).schema(schema).parquet(location)
    )


def read_csv_file_stream(
    spark: SparkSession, location: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the CSV files in a directory, one row per file."""
    reader = (
        _create_stream_reader(spark, files_per_batch)
        .format("binaryFile")
        .options(**CSV_FILE_OPTIONS)
    )
    return to_delivered_files(reader.schema(_BINARY_FILE_COLUMNS).load(location))


def start(
    stream: DataFrame,
    config: Schedule,
    write_batch: Callable[[DataFrame, BatchId], object],
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes `write_batch` each micro-batch and an id that is stable across restarts."""

    def write_with_batch_id(batch_df: DataFrame, epoch_id: int) -> None:
        # The query id is stored in the checkpoint, so a new checkpoint never reuses old batch ids.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with short_lived_steps():
            write_batch(
                batch_df, BatchId(f"stream {query_id or config.checkpoint}", epoch_id)
            )

    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", config.checkpoint)
        .trigger(**trigger)
        .foreachBatch(write_with_batch_id)
        .start()
    )


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.options(**options)
