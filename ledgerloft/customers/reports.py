"""Reports over the full transaction history. Approximations use a fixed-size sketch per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloft.customers.history import (
    customer_purchases,
    finite_amount,
    with_calendar_parts,
)
from ledgerloft.customers.loading import LATE_AFTER_HOURS
from ledgerloft.functions.times import exceeds_hours
from ledgerloft.operators.binning import with_bin
from ledgerloft.sources.folders import materialize

# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# HyperLogLog sketches use 2 ** 14 buckets, for a standard error of 0.8%.
_DISTINCT_BITS = 14


def spend_by_calendar(transactions: DataFrame) -> DataFrame:
    """Aggregate spend by category, month, weekend flag and business-hour flag."""
    calendar_df = with_calendar_parts(
        transactions.dropna(subset=["transaction_date", "category"])
    )
    month = F.trunc(F.col("transaction_date").cast("date"), "month").alias(
        "month_start"
    )
    spend_df = calendar_df.groupBy(
        "category", month, "is_weekend", "is_business_hour"
    ).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("customer_id").alias("customers"),
        F.coalesce(F.sum(finite_amount()), F.lit(0.0)).alias("total_amount"),
        F.avg(finite_amount()).alias("mean_amount"),
    )
    monthly_row_count = F.sum("row_count").over(
        Window.partitionBy("category", "month_start")
    )
    return spend_df.withColumn("row_share", F.col("row_count") / monthly_row_count)


def daily_spend(transactions: DataFrame) -> DataFrame:
    """Aggregate spend by transaction date and category. Supports batch and streaming input."""
    event_time = F.col("transaction_date")
    return (
        transactions.dropna(subset=["transaction_date", "category"])
        .groupBy(event_time.cast("date").alias("spend_day"), "category")
        .agg(
            F.count("*").alias("row_count"),
            F.count(finite_amount()).alias("amount_count"),
            F.coalesce(F.sum(finite_amount()), F.lit(0.0)).alias("total_amount"),
            F.avg(finite_amount()).alias("mean_amount"),
            F.count_if(
                exceeds_hours(event_time, F.col("created_at"), LATE_AFTER_HOURS)
            ).alias("late_rows"),
        )
    )


def amount_quantiles(
    transactions: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Compute approximate amount percentiles per category, without interpolation."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        transactions.select("category", finite_amount().alias("amount"))
        .dropna()
        .groupBy("category")
        .agg(
            F.count("*").alias("amount_count"),
            F.percentile_approx("amount", probabilities, _QUANTILE_ACCURACY).alias(
                "amounts"
            ),
        )
        .select(
            "category", "amount_count", F.posexplode("amounts").alias("place", "amount")
        )
        .select(
            "category",
            F.get(F.lit(list(percentiles)), "place").alias("percentile"),
            "amount_count",
            "amount",
        )
    )


def active_customers(transactions: DataFrame) -> DataFrame:
    """Estimate distinct customers per month and category, with subtotals and a grand total.

    Totals are computed by merging the finest-grained HLL sketches, so each row is read once.
    """
    month = F.trunc(F.col("transaction_date").cast("date"), "month").alias("month")
    # Hash the IDs first: HLL sketches ignore the empty string, which is a valid customer ID.
    sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), _DISTINCT_BITS)
    sketches_df = (
        transactions.dropna(subset=["customer_id", "transaction_date", "category"])
        .groupBy(month, "category")
        .agg(F.count("*").alias("row_count"), sketch.alias("sketch"))
    )
    grouping_levels = F.lit(["month_category", "month", "category", "all"])
    return (
        sketches_df.cube("month", "category")
        .agg(
            F.get(grouping_levels, F.grouping_id().cast("int")).alias("level"),
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"),
        )
        .select(
            "level",
            F.date_format("month", "yyyy-MM").alias("year_month"),
            "category",
            "row_count",
            "customers",
        )
        .fillna("all", ["year_month", "category"])
    )


def heavy_hitter_customers(
    transactions: DataFrame, share_denominator: int = 1_000
) -> DataFrame:
    """Return customers with at least 1 / `share_denominator` of the transactions that have a customer.

    Partial aggregation before the shuffle makes exact counts cheap, so `estimated_rows` is exact.
    """
    purchases_df = customer_purchases(transactions)
    return (
        purchases_df.groupBy("customer_id")
        .agg(F.count("*").alias("estimated_rows"))
        .withColumn("total_rows", F.lit(purchases_df.count()).cast("long"))
        .filter(F.col("estimated_rows") * share_denominator >= F.col("total_rows"))
    )


def spend_percentiles(transactions: DataFrame, num_bins: int = 500) -> DataFrame:
    """Return each customer's total spend and the approximate share of customers at or below it."""
    totals_df = materialize(
        customer_purchases(transactions)
        .groupBy("customer_id")
        .agg(F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_amount"))
    )
    probabilities = F.expr(
        f"array({', '.join(f'{i / num_bins}D' for i in range(1, num_bins + 1))})"
    )
    quantiles = F.percentile_approx(
        "total_amount", probabilities, _QUANTILE_ACCURACY
    ).alias("marks")
    bin_edges = materialize(totals_df.agg(quantiles)).scalar()
    return with_bin(
        totals_df, "passed", F.col("total_amount"), bin_edges, num_bins
    ).select(
        "customer_id",
        "total_amount",
        (F.col("passed") / num_bins).alias("spend_percentile"),
    )
