"""Streaming ingestion of listing files into the listings table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerloft.listings.loading import ListingStore
from ledgerloft.streaming.runner import Schedule, start


def load_files(
    files: DataFrame, store: ListingStore, schedule: Schedule
) -> StreamingQuery:
    """Clean each incoming file independently, and append or quarantine each record exactly once."""
    return start(files, schedule, store.append_files)
