"""Build one row of model-ready features per customer.

Features are grouped into blocks: profile, category pivot, latest rolling statistics and purchase
frequency. Each block is a set of aggregate expressions, so all blocks share one shuffle and one sort
of the transactions and need no joins. Skewed customers are first isolated and split into slices.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloft.customers.categories import CATEGORIES, pivot_columns
from ledgerloft.customers.history import (
    ROLLING_SIZES,
    order_purchases_by_time,
    rolling_feature_name,
)
from ledgerloft.customers.profiles import profile_columns, partial_agg_columns
from ledgerloft.functions.moments import Summary
from ledgerloft.functions.names import alias_columns
from ledgerloft.functions.times import whole_days
from ledgerloft.operators.reshaping import union_all
from ledgerloft.operators.scaling import Scaler
from ledgerloft.operators.slicing import SLICE_COLUMN, Slices
from ledgerloft.sources.folders import materialize


class _FeatureBlock(NamedTuple):
    """Partial aggregates over subsets of a customer's purchases, and the final aggregates that merge them."""

    partial: Mapping[str, Column]
    final: Mapping[str, Column]


def unscaled_features(
    transactions: DataFrame,
    categories: Sequence[str] = CATEGORIES,
    sizes: Sequence[int] = ROLLING_SIZES,
    ties_by_amount: bool = False,
) -> DataFrame:
    """Compute all features in their original units (dollars, counts, days), filling numeric nulls with 0."""
    amount_stats = Summary.unpack("amounts")
    blocks = [
        _FeatureBlock(partial_agg_columns(), profile_columns()),
        _FeatureBlock(
            {}, pivot_columns(categories, amount_stats.count, amount_stats.total)
        ),
        _rolling_block(sizes),
        _frequency_block(),
    ]
    history = order_purchases_by_time(
        transactions, ["amount", "category"], max(sizes), ties_by_amount
    )
    return (
        _aggregate_per_customer(history, blocks, max(sizes), "category")
        .drop("gap_count")
        .fillna(0)
    )


def standardize(
    features: DataFrame, scaler: Scaler | None = None
) -> tuple[DataFrame, Scaler]:
    """Return the features as z-scores and the scaler used, fitting one on `features` if none is given."""
    if scaler is None:
        features = materialize(features)
        scaler = Scaler.fit(features, exclude=["customer_id"])
    return scaler.transform(features), scaler


def scaled_features(
    transactions: DataFrame,
    categories: Sequence[str] = CATEGORIES,
    scaler: Scaler | None = None,
) -> DataFrame:
    """Compute and standardize all features from a transaction history."""
    return standardize(unscaled_features(transactions, categories), scaler)[0]


def latest_rolling_stats(
    transactions: DataFrame, sizes: Sequence[int] = ROLLING_SIZES
) -> DataFrame:
    """Return the last non-null value, if any, of each rolling statistic per customer."""
    history = order_purchases_by_time(transactions, ["amount"], max(sizes))
    return _aggregate_per_customer(
        history, [_rolling_block(sizes)], max(sizes), SLICE_COLUMN
    )


def purchase_frequency(transactions: DataFrame) -> DataFrame:
    """Compute the count and mean of each customer's purchase gaps, truncating each gap to whole days."""
    history = order_purchases_by_time(transactions)
    return _aggregate_per_customer(history, [_frequency_block()], 1, SLICE_COLUMN)


def _aggregate_per_customer(
    history: Slices, blocks: Sequence[_FeatureBlock], lookback: int, subgroup_key: str
) -> DataFrame:
    partial_aggs = [
        column for block in blocks for column in alias_columns(block.partial)
    ]
    final_aggs = [column for block in blocks for column in alias_columns(block.final)]
    return union_all(
        _with_window_columns(part, lookback)
        .groupBy("customer_id", subgroup_key)
        .agg(*partial_aggs)
        .groupBy("customer_id")
        .agg(*final_aggs)
        for part in history.parts()
    )


def _with_window_columns(history: Slices, lookback: int) -> DataFrame:
    """Add the window columns that the feature blocks depend on. Spark prunes any that are unused."""
    window = history.window
    slice_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    amount = F.col("amount")
    row_num = F.col("place")
    transaction_date = F.col("transaction_date")

    def lag_skipping_null_amounts(value: Column) -> Column:
        return F.last(F.when(amount.isNotNull(), value), ignorenulls=True).over(
            preceding_window
        )

    columns = {
        "gap_days": whole_days(F.lag(transaction_date).over(window), transaction_date),
        "recency": F.shiftleft(F.col(SLICE_COLUMN).cast("long"), 32) + row_num,
        "rows_after": F.when(
            history.is_last, F.count("*").over(slice_window) - row_num
        ),
    }
    if "amount" in history.rows.columns:
        columns["rows_since_amount"] = row_num - lag_skipping_null_amounts(row_num)
        columns["amount_step"] = amount - lag_skipping_null_amounts(amount)
    return history.transform(
        lambda df: df.withColumn("place", F.row_number().over(window)).withColumns(
            columns
        ),
        before=lookback,
    )


def _rolling_block(sizes: Sequence[int]) -> _FeatureBlock:
    """Build aggregates for the latest rolling statistics without evaluating a window frame per row.

    Statistics normally come from the final frame. If it has no non-null amount, the last frame that
    does contains only the customer's last amount. If it has fewer than two, the last frame with two
    contains only the last pair of amounts that are close enough to share a frame.
    """
    partial_aggs, final_aggs = {}, {}

    def register_last_non_null(name: str, value: Column) -> Column:
        recency = F.when(value.isNotNull(), F.col("recency"))
        partial_aggs[name] = F.max_by(value, recency)
        partial_aggs[f"{name}_recency"] = F.max(recency)
        return F.max_by(name, f"{name}_recency")

    last_amount = register_last_non_null("last_amount", F.col("amount"))
    pair_std = F.abs("amount_step") / math.sqrt(2)
    for size in sizes:
        partial_aggs[f"frame_{size}"] = Summary.of(
            F.when(F.col("rows_after") < size, F.col("amount"))
        ).pack()
        frame_stats = Summary.unpack(f"frame_{size}").merge()
        last_pair_std = register_last_non_null(
            f"pair_{size}", F.when(F.col("rows_since_amount") < size, pair_std)
        )
        final_aggs[rolling_feature_name(size, "mean")] = F.coalesce(
            frame_stats.mean, last_amount
        )
        final_aggs[rolling_feature_name(size, "std")] = F.coalesce(
            frame_stats.sample_std, last_pair_std
        )
        final_aggs[rolling_feature_name(size, "max")] = F.coalesce(
            frame_stats.high, last_amount
        )
    return _FeatureBlock(partial_aggs, final_aggs)


def _frequency_block() -> _FeatureBlock:
    return _FeatureBlock(
        {"gaps": F.count("gap_days"), "days_in_gaps": F.sum("gap_days")},
        {
            "gap_count": F.sum("gaps"),
            "avg_days_between_transactions": F.try_divide(
                F.sum("days_in_gaps"), F.sum("gaps")
            ),
        },
    )
