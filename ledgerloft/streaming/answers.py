"""Streaming feature lookups and price quotes, processed exactly once despite repeated or late retries.

Requests are deduplicated against the `answers` table. `dropDuplicates` would need either a watermark,
which drops late requests, or a second copy of every id in the state store. Set the table's `sorted_by`
to the id column so that a small batch reads only a few Parquet pages.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloft.models import price
from ledgerloft.models.forest import Forest
from ledgerloft.operators.matching import filter_by_keys
from ledgerloft.sources.folders import materialize
from ledgerloft.sources.tables import BatchId, Table
from ledgerloft.store.serving import lookup_features
from ledgerloft.store.versions import get_latest_versions
from ledgerloft.streaming.runner import Schedule, start


def serve_features(
    lookups: DataFrame, store: DataFrame, answers: Table, schedule: Schedule
) -> StreamingQuery:
    """Serve lookups from a snapshot of the latest features, taken when the stream starts."""
    latest_features = materialize(get_latest_versions(store))
    write_batch = _make_idempotent_writer(
        answers, "lookup_id", lambda df: lookup_features(df, latest_features)
    )
    return start(lookups.select("lookup_id", "customer_id"), schedule, write_batch)


def price_requests(
    requests: DataFrame, model_location: str, answers: Table, schedule: Schedule
) -> StreamingQuery:
    """Price requests with the model loaded from `model_location` when the stream starts."""
    forest = Forest.load(requests.sparkSession, model_location)
    # Score outside foreachBatch so the trees are sent to the executors once, not once per batch.
    quotes = price.quote(forest, requests)
    return start(
        quotes, schedule, _make_idempotent_writer(answers, "request_id", lambda df: df)
    )


def filter_unprocessed_requests(
    requests: DataFrame, answers: DataFrame, key: str
) -> DataFrame:
    """Return requests not yet in `answers`, scanning only that table's key column without shuffling it."""
    # The range filter enables data skipping via Parquet statistics when ids are increasing.
    min_id, max_id = requests.agg(F.min(key), F.max(key)).first()
    processed_ids = filter_by_keys(
        answers.select(key).filter(F.col(key).between(min_id, max_id)), requests, [key]
    )
    return requests.join(processed_ids, key, "left_anti")


def _make_idempotent_writer(
    answers: Table, key: str, process_requests: Callable[[DataFrame], DataFrame]
) -> Callable[[DataFrame, BatchId], None]:
    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if answers.holds(batch_id):
            return
        new_requests = materialize(batch_df.distinct())
        if answers.exists():
            new_requests = filter_unprocessed_requests(
                new_requests, answers.read(), key
            )
        answers.append(process_requests(new_requests), batch_id)

    return write_batch
