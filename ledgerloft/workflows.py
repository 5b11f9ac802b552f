"""End-to-end pricing and spend pipelines, from raw input to a saved model.

Every stage commits the run id atomically with its output, so a run restarted with the same id
resumes after its last completed stage.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloft.listings.loading import ListingStore
from ledgerloft.models import price, spend
from ledgerloft.models.forest import Forest, ForestSettings
from ledgerloft.reporting import log_message
from ledgerloft.sources.tables import BatchId, Table
from ledgerloft.store.feature_store import FeatureStore
from ledgerloft.store.publishing import publish_history


@dataclass(frozen=True)
class PricingRun:
    """The stored prices of a pricing run, with its load and training metrics."""

    prices: DataFrame
    loaded_rows: int
    usable_rows: int
    test_rows: int
    test_r2: float


def run_pricing_pipeline(
    files: DataFrame,
    requests: DataFrame,
    location: str,
    run: str,
    settings: ForestSettings = price.PRICE_FOREST,
) -> PricingRun:
    """Load listing files, train the price model on the stored table, and price the requests.

    Writes `listings`, `listings_quarantine`, `model` and `prices` under `location`.
    """
    spark = files.sparkSession
    store = ListingStore(spark, f"{location}/listings")
    model_location = f"{location}/model"
    prices = Table(spark, f"{location}/prices")
    batch_id = BatchId(run)

    if not store.listings.holds(batch_id):
        store.replace_from_files(files, batch_id)
    listings = store.listings.read()

    # Generated listing ids depend on partitioning, so use a stable key for a deterministic split.
    split_key = F.concat_ws(":", "file_id", "record_no")
    split_df = price.split_listings(listings.withColumn("listing_id", split_key))
    if Forest.saved_run(spark, model_location) != run:
        price.fit(split_df, settings).save(spark, model_location, run)
    forest = Forest.load(spark, model_location)
    metrics = price.evaluate(forest, split_df).metrics

    if not prices.holds(batch_id):
        write_result = prices.replace(
            price.quote(forest, requests).distinct(), batch_id
        )
        log_message("wrote %d prices to %s", write_result.count, prices.location)
    usable_count = sum(split.row_count for split in metrics.values())
    test_metrics = metrics["test"]
    return PricingRun(
        prices.read(),
        listings.count(),
        usable_count,
        test_metrics.row_count,
        test_metrics.r2,
    )


def run_spend_training_pipeline(
    transactions: DataFrame,
    location: str,
    run_at: datetime,
    settings: ForestSettings = spend.SPEND_FOREST,
) -> spend.SpendTraining:
    """Publish features for a transaction history, then train the spend model on the stored features.

    Writes `feature_store` and `model` under `location`.
    """
    store = FeatureStore(transactions.sparkSession, f"{location}/feature_store")
    publish_history(transactions, store, run_at)
    return spend.train(store.read(), f"{location}/model", settings, by_customer=True)
