"""Customer spend profiles: full computation, incremental updates and point-in-time backfills.

All three use partial aggregates: one row of mergeable totals per customer and category. These are
plain aggregations, so even the largest account does not cause task skew.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloft.customers.history import customer_purchases
from ledgerloft.functions.moments import Summary
from ledgerloft.functions.names import alias_columns
from ledgerloft.functions.numbers import flag
from ledgerloft.functions.times import (
    is_business_hour,
    is_weekend,
    time_literal,
    whole_days,
)
from ledgerloft.operators.skew import repartition_by_load
from ledgerloft.sources.folders import materialize
from ledgerloft.sources.tables import BatchId, KeyedTable, SnapshotTable, WriteResult

# Target number of partial aggregate rows per backfill task, at roughly 700 bytes each.
TALLIES_PER_TASK = 500_000


def partial_agg_columns() -> dict[str, Column]:
    """Return the expressions that reduce purchases to mergeable partial aggregates."""
    transaction_date = F.col("transaction_date")
    return {
        "purchases": F.count("*"),
        "dated": F.count(transaction_date),
        "on_weekends": F.sum(is_weekend(transaction_date)),
        "in_business_hours": F.sum(is_business_hour(transaction_date)),
        "first_date": F.min(transaction_date),
        "last_date": F.max(transaction_date),
        "amounts": Summary.of(F.col("amount")).pack(),
    }


def profile_columns() -> dict[str, Column]:
    """Return the expressions that combine a customer's partial aggregates into a profile.

    Ties for the most frequent category go to the first in code point order.
    """
    amount_stats = Summary.unpack("amounts").merge()
    category = F.col("category")
    category_sort_key = F.when(
        category.isNotNull(), F.struct(-F.col("purchases"), category)
    )
    return {
        "avg_transaction_amount": amount_stats.mean,
        "std_transaction_amount": amount_stats.sample_std,
        "min_transaction_amount": amount_stats.low,
        "max_transaction_amount": amount_stats.high,
        "transaction_count": amount_stats.count,
        "total_amount": amount_stats.total,
        "most_frequent_category": F.min(category_sort_key)["category"],
        "category_diversity": F.count(category),
        "customer_lifetime_days": whole_days(F.min("first_date"), F.max("last_date")),
        "total_transactions": F.sum("dated"),
        "weekend_transaction_ratio": F.sum("on_weekends") / F.sum("purchases"),
        "business_hour_ratio": F.sum("in_business_hours") / F.sum("purchases"),
    }


def spend_profiles(transactions: DataFrame) -> DataFrame:
    """Compute one spend profile per customer."""
    return _build_profiles(_compute_partial_aggs(transactions))


class ProfileStore:
    """Stored profiles that are updated incrementally, without rescanning earlier purchases."""

    def __init__(self, spark: SparkSession, location: str):
        self.tallies = KeyedTable(spark, f"{location}/tallies", ["customer_id"])
        self.profiles = KeyedTable(spark, f"{location}/profiles", ["customer_id"])

    def add(self, purchases: DataFrame, batch_id: BatchId) -> None:
        """Upsert the profiles of the customers in `purchases`. Idempotent per `batch_id`.

        If a run fails between the two table writes, a retry writes only the second table.
        """
        if self.profiles.holds(batch_id):
            return
        partials_df = _compute_partial_aggs(purchases)
        if self.tallies.exists():
            new_df = materialize(partials_df)
            partials_df = self.tallies.lookup(new_df)
            if not self.tallies.holds(batch_id):
                partials_df = self.tallies.upsert(
                    _merge_partial_aggs(partials_df.unionByName(new_df)), batch_id
                ).rows
        else:
            partials_df = self.tallies.upsert(partials_df, batch_id).rows
        self.profiles.upsert(_build_profiles(partials_df), batch_id)


def profiles_as_of(transactions: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Compute profiles as of midnight on each cutoff date (`as_of`) from the rows loaded before it.

    Each row is aggregated once, under the first cutoff that includes it. Only partial aggregates are
    replicated to later cutoffs, and only after the last shuffle. A narrow scan first estimates the
    resulting row count, so more customers or cutoffs increase the task count rather than task size.
    """
    cutoffs = sorted(set(cutoffs))
    created_at = F.col("created_at")
    first_cutoff_index = sum(
        (flag(created_at >= time_literal(cutoff)) for cutoff in cutoffs[:-1]), F.lit(0)
    )
    eligible_df = transactions.filter(
        created_at < time_literal(cutoffs[-1])
    ).withColumn("missed", first_cutoff_index)
    as_of_dates = F.slice(F.lit(cutoffs), F.col("missed") + 1, len(cutoffs))
    (rows_per_cutoff,) = eligible_df.agg(
        F.approx_count_distinct(F.xxhash64("customer_id", "category"))
    ).first()
    partials_df = _compute_partial_aggs(eligible_df, "missed")
    estimated_rows = rows_per_cutoff * len(cutoffs)
    if estimated_rows > TALLIES_PER_TASK:
        partials_df = repartition_by_load(
            partials_df, estimated_rows, TALLIES_PER_TASK, "customer_id"
        )
    else:
        # AQE can coalesce these partitions, so a short history produces few output files.
        partials_df = partials_df.repartition("customer_id")
    return _build_profiles(
        _merge_partial_aggs(
            partials_df.withColumn("as_of", F.explode(as_of_dates)), "as_of"
        ),
        "as_of",
    )


def backfill_profiles(
    transactions: DataFrame, cutoffs: Sequence[date], snapshot_table: SnapshotTable
) -> WriteResult:
    """Write one profile snapshot per cutoff, leaving snapshots for other dates unchanged."""
    return snapshot_table.replace_snapshots(
        profiles_as_of(transactions, cutoffs), cutoffs
    )


def _compute_partial_aggs(transactions: DataFrame, *keys: str) -> DataFrame:
    grouped = customer_purchases(transactions).groupBy(*keys, "customer_id", "category")
    return grouped.agg(*alias_columns(partial_agg_columns()))


def _merge_partial_aggs(partials_df: DataFrame, *keys: str) -> DataFrame:
    count_columns = ("purchases", "dated", "on_weekends", "in_business_hours")
    return partials_df.groupBy(*keys, "customer_id", "category").agg(
        *[F.sum(name).alias(name) for name in count_columns],
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        Summary.unpack("amounts").merge().pack().alias("amounts"),
    )


def _build_profiles(partials_df: DataFrame, *keys: str) -> DataFrame:
    return partials_df.groupBy(*keys, "customer_id").agg(
        *alias_columns(profile_columns())
    )
