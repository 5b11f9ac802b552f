"""Pivot customer spending into count, mean and sum columns per category."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloft.customers.history import customer_purchases
from ledgerloft.functions.names import fingerprint, alias_columns, sql_string_literal
from ledgerloft.functions.numbers import flag
from ledgerloft.functions.text import lower_ascii
from ledgerloft.sources.datasets import create_small_df
from ledgerloft.sources.folders import materialize

# Default categories for a new feature store, in column order.
CATEGORIES = ("clothing", "electronics", "entertainment", "grocery")

_COUNT_SUFFIX = "_count_amount"
_MAX_PREFIX_LENGTH = 40


class DiscoveredPivot(NamedTuple):
    """A pivoted DataFrame and the categories found in the data."""

    wide: DataFrame
    categories: list[str]


def category_column_prefix(category: str) -> str:
    """Return a category's column prefix, which is the category itself if it is a plain identifier.

    Other categories get a hash suffix so that `Grocery` and `grocery ` never collide with `grocery`.
    The prefix depends only on the category, so it is stable across runs.
    """
    prefix = re.sub("[^a-z0-9]+", "_", category.lower())[:_MAX_PREFIX_LENGTH].strip("_")
    return (
        prefix
        if prefix and prefix == category
        else f"{prefix or 'category'}__{fingerprint(category)}"
    )


def get_category_prefixes(columns: Sequence[str]) -> list[str]:
    """Extract the category prefixes from a feature table's column names."""
    return [
        name.removesuffix(_COUNT_SUFFIX)
        for name in columns
        if name.endswith(_COUNT_SUFFIX)
    ]


def pivot_columns(
    categories: Sequence[str], partial_count: Column, partial_sum: Column
) -> dict[str, Column]:
    """Build per-category aggregates: counts, then means, then sums, each 0 if there are no amounts.

    Each input row represents `partial_count` amounts that add up to `partial_sum`.
    """
    counts, means, sums = {}, {}, {}
    for category in categories:
        prefix = category_column_prefix(category)
        matches_category = F.col("category") == category
        amount_count = F.sum(F.when(matches_category, partial_count).otherwise(0))
        amount_sum = F.coalesce(
            F.sum(F.when(matches_category, partial_sum)), F.lit(0.0)
        )
        counts[prefix + _COUNT_SUFFIX] = amount_count
        means[f"{prefix}_mean_amount"] = amount_sum / F.greatest(amount_count, F.lit(1))
        sums[f"{prefix}_sum_amount"] = amount_sum
    return counts | means | sums


def category_pivot(
    transactions: DataFrame, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Pivot spending to one row per customer, matching the given categories exactly."""
    amount = F.col("amount")
    agg_exprs = pivot_columns(categories, flag(amount.isNotNull()), amount)
    return (
        customer_purchases(transactions)
        .groupBy("customer_id")
        .agg(*alias_columns(agg_exprs))
    )


def pivot_all_categories(transactions: DataFrame) -> DiscoveredPivot:
    """Pivot on every category found in customer purchases, regardless of cardinality.

    Each customer's aggregates are shuffled as one sparse map and only then expanded into columns.
    """
    agg_exprs = {
        "count": F.count("amount"),
        "mean": F.avg("amount"),
        "sum": F.sum("amount"),
    }
    grouped = customer_purchases(transactions).groupBy("customer_id", "category")
    stats_df = materialize(
        grouped.agg(F.struct(*alias_columns(agg_exprs)).alias("amounts"))
    )
    categories = sorted(
        category
        for (category,) in stats_df.select("category").dropna().distinct().collect()
    )
    map_entry = F.when(F.col("category").isNotNull(), F.struct("category", "amounts"))
    customers_df = stats_df.groupBy("customer_id").agg(
        F.map_from_entries(F.collect_list(map_entry)).alias("cells")
    )
    pivot_exprs = [
        f"coalesce(cells[{sql_string_literal(category)}].{stat}, 0) AS `{category_column_prefix(category)}_{stat}_amount`"
        for stat in agg_exprs
        for category in categories
    ]
    wide_df = customers_df.selectExpr(
        "customer_id", "bigint(size(cells)) AS category_diversity", *pivot_exprs
    )
    return DiscoveredPivot(wide_df, categories)


def compare_with_store(
    incoming_df: DataFrame, store_columns: Sequence[str]
) -> DataFrame:
    """Compare incoming categories with the feature store's before a snapshot is published.

    A stored category is 'known' if it appears in the input and 'absent' if not. Any other category is a
    'variant' if it differs from a stored one only in case or surrounding spaces, and 'new' otherwise.
    """
    stored_categories = get_category_prefixes(store_columns)
    incoming_stats_df = (
        incoming_df.filter("category IS NOT NULL")
        .groupBy("category")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("customer_id").alias("customers"),
            F.min("delivered_at").alias("first_delivered_at"),
        )
    )
    expected_df = create_small_df(
        incoming_df.sparkSession,
        [(name,) for name in stored_categories],
        "category string",
    )
    category = F.col("category")
    status = (
        F.when(F.col("row_count").isNull(), "absent")
        .when(category.isin(stored_categories), "known")
        .when(lower_ascii(F.trim(category)).isin(stored_categories), "variant")
        .otherwise("new")
    )
    return (
        incoming_stats_df.join(expected_df, "category", "full")
        .select(
            "category",
            status.alias("status"),
            "row_count",
            "customers",
            "first_delivered_at",
        )
        .fillna(0)
    )
