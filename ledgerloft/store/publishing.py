"""Jobs that compute and publish customer features. Each is idempotent for a given run timestamp."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloft.customers.categories import category_column_prefix
from ledgerloft.customers.features import standardize, unscaled_features
from ledgerloft.customers.loading import append_purchases
from ledgerloft.errors import SchemaMismatchError
from ledgerloft.functions.times import time_literal
from ledgerloft.operators.scaling import Scaler
from ledgerloft.reporting import log_message
from ledgerloft.sources.tables import Table
from ledgerloft.store.feature_store import FeatureStore, get_run_batch_id

PREVIEW_CUSTOMERS = 5
PREVIEW_COLUMNS = (
    "customer_id",
    "avg_transaction_amount",
    "transaction_count",
    "most_frequent_category",
)


@dataclass(frozen=True)
class DeliveryRun:
    """The number of rows a run added to each table, and a preview of a few customers' versions."""

    purchases: int
    customers: int
    preview: DataFrame


def publish_history(
    transactions: DataFrame,
    store: FeatureStore,
    run_at: datetime,
    scaler: Scaler | None = None,
) -> int:
    """Publish scaled features for the full transaction history and return the number of rows added."""
    if store.has_run(run_at):
        log_message("the run of %s is published already", run_at)
        return 0
    features, scaler = standardize(
        unscaled_features(transactions, store.categories()), scaler
    )
    return store.publish(features, run_at, scaler).count


def load_and_publish(
    purchases: DataFrame, transactions: Table, store: FeatureStore, run_at: datetime
) -> DeliveryRun:
    """Append a batch of purchases, publish scaled features for that batch only, and log a preview."""
    already_loaded = transactions.holds(get_run_batch_id(run_at))
    load_result = append_purchases(
        transactions, purchases, run_at, get_run_batch_id(run_at)
    )
    customer_count = 0
    if not store.has_run(run_at):
        batch_df = load_result.rows
        if already_loaded:
            batch_df = transactions.read().filter(
                F.col("created_at") == time_literal(run_at)
            )
        features, scaler = standardize(
            unscaled_features(batch_df, store.categories(), ties_by_amount=True)
        )
        customer_count = store.publish(features, run_at, scaler).count
    return DeliveryRun(
        load_result.count, customer_count, _preview_features(store, run_at)
    )


def publish_with_category(
    transactions: DataFrame, store: FeatureStore, category: str, run_at: datetime
) -> int:
    """Publish features with an additional category, evolving the store's schema on a mismatch."""
    if category_column_prefix(category) != category:
        raise ValueError(
            f"a stored category must be a lower-case identifier, not {category!r}"
        )
    features, scaler = standardize(
        unscaled_features(transactions, sorted({*store.categories(), category}))
    )
    try:
        return store.publish(features, run_at, scaler).count
    except SchemaMismatchError as error:
        log_message("widening the store: %s", error)
    store.widen_for(features)
    return store.publish(features, run_at, scaler).count


def _preview_features(store: FeatureStore, run_at: datetime) -> DataFrame:
    sorted_customers = (
        store.read_run(run_at).select("customer_id").orderBy("customer_id")
    )
    customer_ids = [row.customer_id for row in sorted_customers.take(PREVIEW_CUSTOMERS)]
    preview = (
        store.retrieve(customer_ids)
        .filter(F.lit(bool(customer_ids)))
        .select(*PREVIEW_COLUMNS)
    )
    for row in preview.toLocalIterator():
        log_message("stored features: %s", row)
    return preview
