"""Queries that publish to, read from and maintain the feature store."""

import uuid
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloft.customers.loading import transactions_table
from ledgerloft.functions.times import time_literal
from ledgerloft.operators.reshaping import union_all
from ledgerloft.plans.run_times import DAILY_RUNS, RUN_AT, SERVING_STARTS_AT
from ledgerloft.plans.transactions import (
    copy_transactions,
    read_delivery,
    read_transactions,
)
from ledgerloft.sources import catalog
from ledgerloft.sources.datasets import read_dataset
from ledgerloft.sources.folders import new_step_folder, new_work_folder
from ledgerloft.store import monitoring, publishing, versions
from ledgerloft.store.feature_store import FeatureStore
from ledgerloft.store.serving import ServingTable

CUSTOMER_TOTALS = """
SELECT customer_id, coalesce(transaction_rows, 0) AS transaction_rows,
       coalesce(stored_amount, 0) AS stored_amount, coalesce(versions, 0) AS versions,
       features_at, avg_transaction_amount
FROM (SELECT customer_id, count(*) AS transaction_rows,
             sum(transaction_amount) FILTER (WHERE abs(transaction_amount) < double('inf')) AS stored_amount
      FROM IDENTIFIER(:purchases) GROUP BY customer_id)
FULL JOIN (SELECT customer_id, count(*) AS versions, max(created_at) AS features_at,
                  max_by(avg_transaction_amount, (created_at, feature_id)) AS avg_transaction_amount
           FROM IDENTIFIER(:store) GROUP BY customer_id) USING (customer_id)
WHERE customer_id IS NOT NULL
"""


def read_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all stored versions of every customer's features."""
    return read_dataset(spark, data_dir, "feature_store")


def read_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customer feature lookup requests."""
    return read_dataset(spark, data_dir, "feature_lookups")


def copy_store(spark: SparkSession, data_dir: str) -> FeatureStore:
    """Create a feature store seeded with the stored versions, preserving their ids."""
    store = FeatureStore(spark, new_work_folder(spark, "feature-store"))
    store.replace(read_store(spark, data_dir))
    return store


def load_and_publish_features(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Load incoming transactions and return the published snapshot with each customer's version count."""
    store = copy_store(spark, data_dir)
    transactions = copy_transactions(spark, data_dir)
    publishing.load_and_publish(
        read_delivery(spark, data_dir), transactions, store, run_at
    )
    snapshot = store.read_run(run_at)
    version_counts = (
        store.read().groupBy("customer_id").agg(F.count("*").alias("versions"))
    )
    return snapshot.join(version_counts, "customer_id").select(
        *snapshot.columns, "versions"
    )


def publish_named_customer_tables(
    spark: SparkSession,
    data_dir: str,
    namespace: str | None = None,
    runs: Sequence[datetime] = DAILY_RUNS,
) -> DataFrame:
    """Publish to two catalog tables and query per-customer totals at the start and after each run."""
    namespace = namespace or f"ledgerloft_{uuid.uuid4().hex}"
    catalog.create_namespace(spark, namespace, new_work_folder(spark, "namespace"))
    transactions = transactions_table(spark, f"{namespace}.customer_transactions")
    store = FeatureStore(spark, f"{namespace}.customer_features")
    for table, read_seed_data in (
        (transactions, read_transactions),
        (store, read_store),
    ):
        if not table.exists():
            table.replace(read_seed_data(spark, data_dir))

    def query_totals(run_no: int) -> DataFrame:
        table_names = {"purchases": transactions.name, "store": store.name}
        return spark.sql(CUSTOMER_TOTALS, table_names).select(
            F.lit(run_no).alias("run_no"), "*"
        )

    totals_by_run = [query_totals(0)]
    for run_at in runs:
        publishing.load_and_publish(
            read_delivery(spark, data_dir), transactions, store, run_at
        )
        totals_by_run.append(query_totals(len(totals_by_run)))
    return union_all(totals_by_run)


def widen_feature_store(
    spark: SparkSession,
    data_dir: str,
    category: str = "travel",
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Return the store after adding a category's columns and publishing a snapshot that populates them."""
    store = copy_store(spark, data_dir)
    publishing.publish_with_category(
        read_transactions(spark, data_dir), store, category, run_at
    )
    return store.read()


def compact_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the store without consecutive duplicate versions and return the remaining rows."""
    return copy_store(spark, data_dir).compact().rows


def upsert_current_features(
    spark: SparkSession, data_dir: str, starts_at: date = SERVING_STARTS_AT
) -> DataFrame:
    """Seed a serving table with the versions created before `starts_at`, then upsert the backlog.

    The latest run is merged first so that it is served soonest, then earlier runs are backfilled.
    Merging the latest run again confirms that the table is up to date.
    """
    store = read_store(spark, data_dir)
    created_at = F.col("created_at")
    serving = ServingTable(spark, new_work_folder(spark, "current-features"))
    serving.merge(store.filter(created_at < time_literal(starts_at)))
    initial_version = serving.versions.current()
    backlog = store.filter(created_at >= time_literal(starts_at))
    latest_run_at = time_literal(backlog.agg(F.max(created_at)).first()[0] or starts_at)
    for run_filter in (
        created_at == latest_run_at,
        created_at < latest_run_at,
        created_at == latest_run_at,
    ):
        serving.merge(backlog.filter(run_filter))
    return serving.outcomes_since(initial_version)


def retrieve_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all versions for the requested customers, numbered newest first in `row_position`."""
    requested_df = versions.filter_by_customers(
        read_store(spark, data_dir), read_lookups(spark, data_dir)
    )
    return versions.export_newest_first(
        requested_df, f"{new_step_folder(spark)}/versions"
    )


def export_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the whole store to files sorted newest first, then read it back."""
    location = new_work_folder(spark, "feature-export")
    return versions.export_newest_first(read_store(spark, data_dir), location)


def latest_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest features and version count."""
    return versions.get_latest_versions(
        read_store(spark, data_dir), count_name="versions"
    )


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each lookup to the customer's features as of the requested timestamp."""
    return versions.join_point_in_time(
        read_lookups(spark, data_dir), read_store(spark, data_dir)
    )


def feature_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version's validity period and its changes from the previous version."""
    return versions.compute_validity_periods(read_store(spark, data_dir))


def feature_store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each run's features are complete, standardized and unique per customer."""
    return monitoring.audit_runs(read_store(spark, data_dir))


def feature_drift_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between consecutive runs."""
    return monitoring.compute_run_drift(read_store(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the current features to detect redundancy or label leakage."""
    return monitoring.compute_correlations(read_store(spark, data_dir))


def stale_feature_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each customer's features as missing, stale or current, to plan the next run."""
    return monitoring.check_freshness(
        read_transactions(spark, data_dir), read_store(spark, data_dir)
    )
