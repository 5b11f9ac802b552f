"""As-of (point-in-time) join of queries to versioned records."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloft.operators.slicing import slice_groups


class Timeline(NamedTuple):
    """A DataFrame with the names of its timestamp column and unique numeric ID column."""

    rows: DataFrame
    time: str
    id: str


def match_as_of(queries: Timeline, versions: Timeline, join_key: str) -> DataFrame:
    """Return each query's ID, key and timestamp with the latest version ID at or before that time.

    Timestamp ties go to the highest version ID. Unmatched queries, including those with a null key
    or timestamp, get a null version ID. Both sides are unioned and sorted per key, and the latest
    version is forward-filled, so cost scales with the sum of their sizes rather than the product.
    """

    def to_events(timeline: Timeline, is_query: bool) -> DataFrame:
        return timeline.rows.select(
            join_key,
            F.col(timeline.time).alias("_time"),
            F.lit(is_query).alias("_is_question"),
            F.col(timeline.id).alias("_id"),
        )

    events_df = (
        to_events(versions, False).dropna().unionByName(to_events(queries, True))
    )
    slices = slice_groups(events_df, [join_key], ["_time", "_is_question", "_id"])
    version = F.when(~F.col("_is_question"), F.struct("_time", "_id"))
    return (
        slices.with_running(slices.rows, highest={"_version": version})
        .filter("_is_question")
        .select(
            F.col("_id").alias(queries.id),
            join_key,
            F.col("_time").alias(queries.time),
            F.col("_version._id").alias(versions.id),
        )
    )
