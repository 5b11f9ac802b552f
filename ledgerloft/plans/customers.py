"""Queries that aggregate the transaction history to one row per customer."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloft.customers import categories, features, profiles
from ledgerloft.functions.times import time_literal
from ledgerloft.operators.scaling import Scaler
from ledgerloft.plans.run_times import MONTHLY_CUTOFFS, SCALER_SAVED_AT
from ledgerloft.plans.transactions import read_delivery, read_transactions
from ledgerloft.reporting import log_message
from ledgerloft.sources.datasets import create_small_df
from ledgerloft.sources.folders import new_work_folder
from ledgerloft.sources.tables import BatchId, SnapshotTable, Table


def customer_spend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute amount statistics, most frequent category, lifetime, and weekend and business-hour ratios."""
    return profiles.spend_profiles(read_transactions(spark, data_dir))


def refresh_customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge an incoming batch into the stored profiles and return each with its merge outcome."""
    store = profiles.ProfileStore(spark, new_work_folder(spark, "profiles"))
    store.add(read_transactions(spark, data_dir), BatchId("history"))
    previous_version = store.profiles.versions.current()
    store.add(read_delivery(spark, data_dir), BatchId("delivery"))
    return store.profiles.outcomes_since(previous_version)


def backfill_monthly_profiles(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = MONTHLY_CUTOFFS
) -> DataFrame:
    """Backfill and return profile snapshots as of the start of each month."""
    snapshots = SnapshotTable(
        spark, new_work_folder(spark, "monthly-profiles"), "as_of"
    )
    profiles.backfill_profiles(read_transactions(spark, data_dir), cutoffs, snapshots)
    return snapshots.read()


def customer_category_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the count, mean and sum of each customer's amounts by the store's categories."""
    return categories.category_pivot(read_transactions(spark, data_dir))


def pivot_discovered_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table with count, mean and sum columns for every category in the history.

    Also write a lookup table mapping each category to its column prefix.
    """
    location = new_work_folder(spark, "category-pivot")
    pivot = categories.pivot_all_categories(read_transactions(spark, data_dir))
    prefixes = [
        (name, categories.category_column_prefix(name)) for name in pivot.categories
    ]
    Table(spark, f"{location}/stems").replace(
        create_small_df(spark, prefixes, "category string, stem string")
    )
    log_message(
        "writing the pivot of %d categories, and their column stems, to %s",
        len(prefixes),
        location,
    )
    return Table(spark, f"{location}/wide").replace(pivot.wide).rows


def customer_latest_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest rolling statistics over 7 and 30 transactions."""
    return features.latest_rolling_stats(read_transactions(spark, data_dir))


def customer_purchase_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's mean number of whole days between purchases."""
    return features.purchase_frequency(read_transactions(spark, data_dir))


def customer_features_unscaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customer features in their original units: dollars, counts and days."""
    return features.unscaled_features(read_transactions(spark, data_dir))


def customer_features_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customer features, with numeric columns z-scored across all customers."""
    return features.scaled_features(read_transactions(spark, data_dir))


def feature_scaling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved mean and standard deviation used to z-score each feature."""
    scaler = _save_and_load_scaler(read_transactions(spark, data_dir))
    rows = [(name, *stats, stats.scale) for name, stats in scaler.statistics.items()]
    schema = "feature string, customers long, mean_value double, std_value double, scale_value double"
    return create_small_df(spark, rows, schema)


def apply_saved_feature_scaler(
    spark: SparkSession, data_dir: str, saved_at: date = SCALER_SAVED_AT
) -> DataFrame:
    """Scale the current features with a saved scaler fitted on the rows loaded before `saved_at`."""
    transactions_df = read_transactions(spark, data_dir)
    scaler = _save_and_load_scaler(
        transactions_df.filter(F.col("created_at") < time_literal(saved_at))
    )
    return features.scaled_features(transactions_df, scaler=scaler)


def _save_and_load_scaler(transactions_df: DataFrame) -> Scaler:
    spark = transactions_df.sparkSession
    location = new_work_folder(spark, "feature-scaler")
    Scaler.fit(
        features.unscaled_features(transactions_df), exclude=["customer_id"]
    ).save(spark, location)
    return Scaler.load(spark, location)
