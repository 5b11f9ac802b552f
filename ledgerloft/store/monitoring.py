"""Feature store monitoring: data quality, drift, freshness and correlations.

A run is the set of rows that share a `created_at`.
"""

from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloft.functions.moments import Summary
from ledgerloft.functions.numbers import clamp, finite, flag
from ledgerloft.operators.reshaping import numeric_columns, stack_columns
from ledgerloft.operators.skew import join_lookup
from ledgerloft.sources.datasets import create_small_df
from ledgerloft.sources.folders import materialize
from ledgerloft.store.versions import get_latest_versions

STANDARDIZED_TOLERANCE = 0.001
DRIFT_BIN_EDGES = (-2.0, -1.0, 0.0, 1.0, 2.0)


def audit_runs(store: DataFrame) -> DataFrame:
    """Report missing values, standardization and duplicate customers per run and numeric feature."""
    stats = Summary.unpack("values")
    per_feature = _aggregate_by_run_and_feature(
        store, finite, Summary.of(F.col("value")).pack().alias("values")
    )
    per_run = store.groupBy("created_at").agg(
        F.count("*").alias("row_count"),
        (F.count("*") - F.count_distinct("customer_id")).alias("repeated_customers"),
    )
    std = stats.population_std
    all_zero = (stats.low == 0) & (stats.high == 0)
    scaling_error = F.greatest(F.abs(stats.mean), F.abs(std - 1))
    is_standardized = all_zero | (scaling_error <= STANDARDIZED_TOLERANCE)
    return per_feature.join(per_run, "created_at").select(
        "created_at",
        "feature",
        "row_count",
        "repeated_customers",
        (F.col("row_count") - stats.count).alias("missing_values"),
        stats.low.alias("min_value"),
        stats.high.alias("max_value"),
        std.alias("std_value"),
        F.coalesce(is_standardized, F.lit(False)).alias("standardized"),
    )


def compute_run_drift(
    store: DataFrame, bin_edges: Sequence[float] = DRIFT_BIN_EDGES
) -> DataFrame:
    """Compute each numeric feature's population stability index (PSI) against the previous run.

    Values are binned at `bin_edges`, with an extra bin for missing values. A pseudocount of 0.5 is
    added to every bin to keep the index finite when a bin is empty.
    """
    bins = range(len(bin_edges) + 2)

    def assign_bin(value: Column) -> Column:
        return F.when(finite(value).isNull(), bins[-1]).otherwise(
            sum(flag(value >= edge) for edge in bin_edges)
        )

    counts = [F.count_if(F.col("value") == i) for i in bins]
    proportions = [(count + 0.5) / (F.count("*") + 0.5 * len(bins)) for count in counts]
    window = Window.partitionBy("feature").orderBy("created_at")
    current = F.col("shares")
    previous = F.col("previous_shares")
    psi_terms = [
        (current[i] - previous[i]) * F.ln(current[i] / previous[i]) for i in bins
    ]
    return (
        _aggregate_by_run_and_feature(
            store, assign_bin, F.array(*proportions).alias("shares")
        )
        .withColumns(
            {
                "previous_run": F.lag("created_at").over(window),
                "previous_shares": F.lag(current).over(window),
            }
        )
        .filter("previous_run IS NOT NULL")
        .select(
            "created_at",
            "feature",
            "previous_run",
            sum(psi_terms).alias("stability_index"),
        )
    )


def check_freshness(transactions: DataFrame, store: DataFrame) -> DataFrame:
    """Label each customer's features 'missing', 'stale' (purchases were loaded since) or 'current'."""
    published = materialize(
        store.groupBy("customer_id").agg(F.max("created_at").alias("features_at"))
    )
    load_times = transactions.select("customer_id", "created_at").filter(
        "customer_id IS NOT NULL"
    )
    features_at = F.col("features_at")
    loaded_at = F.col("created_at")
    is_pending = loaded_at.isNotNull() & (
        features_at.isNull() | (loaded_at > features_at)
    )
    status = (
        F.when(features_at.isNull(), "missing")
        .when(F.col("pending_rows") > 0, "stale")
        .otherwise("current")
    )
    return (
        join_lookup(load_times, published, ["customer_id"])
        .unionByName(published, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(
            F.max(features_at).alias("features_at"),
            F.max(loaded_at).alias("last_loaded_at"),
            F.count_if(is_pending).alias("pending_rows"),
        )
        .withColumn("status", status)
    )


def compute_correlations(store: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations of numeric features over each customer's latest version.

    A customer is included for a pair if both values are finite. The correlation is null if either
    feature is constant over those customers. Each task emits one partial aggregate per pair.
    """
    feature_names = sorted(
        numeric_columns(store, exclude=["feature_id", "customer_id"])
    )
    x, y = F.col("x"), F.col("y")
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    pearson = F.try_divide(
        F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x)) * F.sqrt(F.regr_syy(y, x))
    )
    return (
        get_latest_versions(store)
        .select(
            F.array(*[finite(F.col(name)) for name in feature_names]).alias("values")
        )
        .select("values", F.posexplode("values").alias("a", "x"))
        .select("a", x, F.posexplode("values").alias("b", "y"))
        .filter("a < b AND x IS NOT NULL AND y IS NOT NULL")
        .groupBy("a", "b")
        .agg(
            F.count("*").alias("customers"),
            F.when(has_variance, clamp(pearson, -1.0, 1.0)).alias("correlation"),
        )
        .join(_build_feature_pairs(store, feature_names), ["a", "b"], "right")
        .select(
            "feature_a",
            "feature_b",
            F.zeroifnull("customers").alias("customers"),
            "correlation",
        )
    )


def _build_feature_pairs(store: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    pairs = [
        (*first, *second) for first, second in combinations(enumerate(feature_names), 2)
    ]
    return create_small_df(
        store.sparkSession, pairs, "a int, feature_a string, b int, feature_b string"
    )


def _aggregate_by_run_and_feature(
    store: DataFrame, transform: Callable[[Column], Column], agg_expr: Column
) -> DataFrame:
    """Apply `transform` to `value`, then aggregate by run and numeric feature."""
    feature_names = numeric_columns(store, exclude=["feature_id", "customer_id"])
    stacked = stack_columns(store, feature_names, keep=["created_at"])
    grouped = stacked.withColumn("value", transform(F.col("value"))).groupBy(
        "created_at", "place"
    )
    return grouped.agg(agg_expr).withColumn(
        "feature", F.get(F.lit(feature_names), "place")
    )
