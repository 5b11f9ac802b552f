"""Streaming queries that append purchases to the transactions table and keep aggregates up to date.

None of them uses a watermark: a purchase is counted at its event time, however late it arrives.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloft.customers.history import (
    ROLLING_SIZES,
    customer_purchases,
    rolling_feature_name,
)
from ledgerloft.customers.loading import append_purchases
from ledgerloft.customers.profiles import ProfileStore
from ledgerloft.customers.reports import daily_spend
from ledgerloft.functions.moments import Summary
from ledgerloft.operators.ordering import top_per_key
from ledgerloft.session import changed_settings
from ledgerloft.sources.folders import materialize
from ledgerloft.sources.tables import BatchId, KeyedTable, Table
from ledgerloft.streaming.runner import Schedule, start

DAILY_SPEND_KEYS = ("spend_day", "category")

_PURCHASE_COLUMNS = ("transaction_date", "transaction_id", "amount")


def append_transactions(
    purchases: DataFrame, table: Table, schedule: Schedule
) -> StreamingQuery:
    """Append each purchase exactly once, with a generated id and an ingestion timestamp."""
    return start(
        purchases,
        schedule,
        lambda df, batch_id: append_purchases(table, df, None, batch_id),
    )


def maintain_profiles(
    purchases: DataFrame, store: ProfileStore, schedule: Schedule
) -> StreamingQuery:
    """Upsert the profiles of the customers in each batch."""
    return start(purchases, schedule, store.add)


def maintain_daily_spend(
    transactions: DataFrame,
    table: KeyedTable,
    schedule: Schedule,
    state_partitions: int = 4,
) -> StreamingQuery:
    """Upsert the daily totals changed by each batch, keyed by `DAILY_SPEND_KEYS`.

    Spark's state store holds the sums. It has one row per day and category regardless of purchase
    volume, so it uses a few partitions instead of the session's shuffle partition count.
    """

    def write_batch(updates: DataFrame, batch_id: BatchId) -> None:
        if table.holds(batch_id):
            # Spark commits a batch's state only once all its rows are read, so consume replays too.
            updates.write.format("noop").mode("append").save()
        else:
            table.upsert(updates, batch_id)

    with changed_settings(
        transactions.sparkSession,
        {"spark.sql.shuffle.partitions": str(state_partitions)},
    ):
        return start(daily_spend(transactions), schedule, write_batch, mode="update")


def maintain_rolling_features(
    transactions: DataFrame,
    table: KeyedTable,
    schedule: Schedule,
    sizes: Sequence[int] = ROLLING_SIZES,
) -> StreamingQuery:
    """Upsert rolling amount statistics over the latest dated purchases, keyed by `customer_id`.

    Each customer's row also stores those purchases in `recent`. No other state is needed, because
    a purchase that has left the rolling window can never re-enter it.
    """

    def get_latest_purchases(purchases: DataFrame) -> DataFrame:
        newest_first = [F.desc("transaction_date"), F.desc("transaction_id")]
        return top_per_key(purchases, "customer_id", newest_first, max(sizes), "age")

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if table.holds(batch_id):
            return
        purchases = (
            customer_purchases(batch_df)
            .select("customer_id", *_PURCHASE_COLUMNS)
            .dropna()
        )
        if table.exists():
            purchases = materialize(get_latest_purchases(purchases).drop("age"))
            existing = table.lookup(purchases)
            purchases = purchases.unionByName(
                existing.select("customer_id", F.inline("recent"))
            )
        table.upsert(
            _compute_rolling_statistics(get_latest_purchases(purchases), sizes),
            batch_id,
        )

    return start(transactions, schedule, write_batch)


def _compute_rolling_statistics(
    latest_purchases: DataFrame, sizes: Sequence[int]
) -> DataFrame:
    agg_exprs = [F.max("transaction_date").alias("last_transaction_date")]
    for size in sizes:
        stats = Summary.of(F.when(F.col("age") <= size, F.col("amount")))
        agg_exprs += [
            stats.mean.alias(rolling_feature_name(size, "mean")),
            stats.sample_std.alias(rolling_feature_name(size, "std")),
            stats.high.alias(rolling_feature_name(size, "max")),
        ]
    recent = F.collect_list(F.struct(*_PURCHASE_COLUMNS)).alias("recent")
    return latest_purchases.groupBy("customer_id").agg(*agg_exprs, recent)
