"""Detect outlier amounts in an incoming batch before they distort customer features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloft.customers.history import customer_purchases, finite_amount
from ledgerloft.functions.moments import Summary
from ledgerloft.functions.numbers import nan_to_null
from ledgerloft.operators.matching import filter_by_keys
from ledgerloft.operators.skew import join_lookup
from ledgerloft.sources.folders import materialize
from ledgerloft.sources.schemas import DELIVERED_PURCHASES_SCHEMA, require_schema


def judge_purchases(
    batch_df: DataFrame,
    transactions: DataFrame,
    min_history: int = 7,
    deviations: float = 3.0,
) -> DataFrame:
    """Return each incoming purchase with its customer's historical amount statistics and a `status`.

    The first matching status applies: 'no_amount' without a finite amount, 'short_history' with fewer
    than `min_history` historical amounts, 'unusual' if more than `deviations` sample standard
    deviations from the mean, otherwise 'usual'. Rows in the batch are classified independently.
    History is aggregated only for customers in the batch.
    """
    require_schema(batch_df, DELIVERED_PURCHASES_SCHEMA, "delivery")
    customer_ids_df = materialize(batch_df.select("customer_id").distinct())
    amount_stats = Summary.of(F.col("amount"))
    history_stats_df = (
        filter_by_keys(
            customer_purchases(transactions), customer_ids_df, ["customer_id"]
        )
        .groupBy("customer_id")
        .agg(
            amount_stats.count.alias("history_count"),
            amount_stats.mean.alias("history_mean"),
            amount_stats.sample_std.alias("history_std"),
        )
    )
    count = F.zeroifnull("history_count")
    abs_deviation = F.abs(finite_amount() - F.col("history_mean"))
    status = (
        F.when(finite_amount().isNull(), "no_amount")
        .when(count < min_history, "short_history")
        .when(abs_deviation > deviations * F.zeroifnull("history_std"), "unusual")
        .otherwise("usual")
    )
    purchases_df = batch_df.select(*DELIVERED_PURCHASES_SCHEMA.names)
    result_cols = [
        count.alias("history_count"),
        "history_mean",
        "history_std",
        status.alias("status"),
    ]
    result_df = join_lookup(
        purchases_df, materialize(history_stats_df), ["customer_id"]
    )
    result_df = result_df.select(*purchases_df.columns, *result_cols)
    return result_df.withColumn(
        "transaction_amount", nan_to_null(F.col("transaction_amount"))
    )
