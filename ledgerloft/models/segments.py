"""Customer segmentation by purchasing behaviour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloft.functions.numbers import finite_or_zero
from ledgerloft.operators.clustering import with_clusters
from ledgerloft.sources.folders import materialize
from ledgerloft.store.versions import VERSION_ORDER, get_latest_versions

BEHAVIOUR_FEATURES = (
    "avg_transaction_amount",
    "transaction_count",
    "category_diversity",
    "weekend_transaction_ratio",
    "business_hour_ratio",
    "avg_days_between_transactions",
)


def segment_customers(store_df: DataFrame, num_segments: int = 8) -> DataFrame:
    """Cluster customers on their latest features, which are z-scores and so carry equal weight."""
    features = [finite_or_zero(F.col(name)).alias(name) for name in BEHAVIOUR_FEATURES]
    latest_df = materialize(
        get_latest_versions(store_df.select("customer_id", *VERSION_ORDER, *features))
    )
    return with_clusters(latest_df, BEHAVIOUR_FEATURES, num_segments).select(
        "customer_id",
        "feature_id",
        F.col("cluster").alias("segment"),
        "squared_distance",
    )
