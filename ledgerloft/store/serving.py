"""A serving table of each customer's latest features, and lookups against it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloft.operators.skew import join_lookup
from ledgerloft.sources.folders import materialize
from ledgerloft.sources.tables import KeyedTable, WriteResult
from ledgerloft.store.versions import VERSION_ORDER, get_latest_versions


class ServingTable(KeyedTable):
    """A table with one row per customer, holding the latest version merged so far."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location, ["customer_id"])

    def merge(self, versions: DataFrame) -> WriteResult:
        """Upsert only versions newer than the stored ones, so replays and out-of-order input are safe."""
        updates = get_latest_versions(versions)
        if self.exists():
            updates = materialize(updates)
            version_key = F.struct(*VERSION_ORDER)
            existing = self.lookup(updates).select(
                "customer_id", version_key.alias("_held")
            )
            is_newer = F.col("_held").isNull() | (version_key > F.col("_held"))
            updates = (
                updates.join(existing, "customer_id", "left")
                .filter(is_newer)
                .drop("_held")
            )
        return self.upsert(updates)


def lookup_features(lookups: DataFrame, latest_features: DataFrame) -> DataFrame:
    """Left join lookups to `latest_features` by customer, flagging matches in `found`."""
    return join_lookup(
        lookups.select("lookup_id", "customer_id"), latest_features, ["customer_id"]
    ).select(
        "lookup_id",
        "customer_id",
        F.col("feature_id").isNotNull().alias("found"),
        *latest_features.drop("customer_id").columns,
    )
