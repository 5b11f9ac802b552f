"""The feature store table: snapshot publishing, retrieval, schema evolution and compaction."""

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloft.customers.categories import CATEGORIES, get_category_prefixes
from ledgerloft.functions.times import time_literal
from ledgerloft.operators.reshaping import numeric_columns
from ledgerloft.operators.scaling import Scaler
from ledgerloft.reporting import log_message
from ledgerloft.sources.schemas import require_columns
from ledgerloft.sources.tables import BatchId, Table, WriteResult
from ledgerloft.store import versions


class FeatureStore(Table):
    """A table of all published customer feature snapshots, each tagged with its run timestamp."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location, id_column="feature_id")

    def categories(self) -> Sequence[str]:
        """Return the categories that a snapshot must have columns for."""
        return (
            get_category_prefixes(self.schema().names) if self.exists() else CATEGORIES
        )

    def has_run(self, run_at: datetime) -> bool:
        """Return whether the run's snapshot has been published."""
        return self.holds(get_run_batch_id(run_at))

    def read_run(self, run_at: datetime) -> DataFrame:
        """Read the snapshot for a single run."""
        return self.read().filter(F.col("created_at") == time_literal(run_at))

    def read_run_in_units(self, run_at: datetime) -> DataFrame:
        """Read a run's snapshot in its original units (dollars, counts, days). Requires a saved scaler."""
        return Scaler.load(self.spark, self._scaler_location(run_at)).restore(
            self.read_run(run_at)
        )

    def publish(
        self, features: DataFrame, run_at: datetime, scaler: Scaler | None = None
    ) -> WriteResult:
        """Save the scaler, if any, and append the snapshot atomically, unless the run is already published.

        The first snapshot creates the store and defines its schema. Later snapshots must match it.
        """
        if scaler is not None and not self.has_run(run_at):
            scaler.save(self.spark, self._scaler_location(run_at))
        result = self.append(
            _build_snapshot(features, run_at), get_run_batch_id(run_at)
        )
        log_message(
            "published features of %d customers to %s", result.count, self.location
        )
        return result

    def widen_for(self, features: DataFrame) -> None:
        """Add any new columns in `features` to the store schema. They are null for existing versions."""
        current_schema = self.schema()
        incoming_schema = _build_snapshot(features, datetime.min).schema
        new_fields = [
            field for field in incoming_schema if field.name not in current_schema.names
        ]
        self.widen(StructType([*current_schema[:-1], *new_fields, current_schema[-1]]))

    def retrieve(self, customers: DataFrame | Iterable[str] | None = None) -> DataFrame:
        """Return all feature versions for the given customers (default: all customers), newest first."""
        return versions.filter_by_customers(self.read(), customers).orderBy(
            *versions.newest_first_order()
        )

    def compact(self) -> WriteResult:
        """Remove consecutive duplicate versions. Lookups still return the same feature values."""
        return self.replace(versions.drop_unchanged_versions(self.read()))

    def _scaler_location(self, run_at: datetime) -> str:
        return f"{self.location}/scalers/{run_at:%Y%m%dT%H%M%S%f}"


def get_run_batch_id(run_at: datetime) -> BatchId:
    """Return the batch ID that tables use as the run's idempotency key."""
    return BatchId(f"run {run_at.isoformat()}")


def _build_snapshot(features: DataFrame, run_at: datetime) -> DataFrame:
    """Prepare features for storage, sorted by customer ID so lookups can skip most Parquet pages."""
    require_columns(features, ["customer_id"], "features")
    numeric_cols = numeric_columns(features, exclude=["customer_id"])
    column_exprs = {name: F.col(name).cast("double") for name in numeric_cols}
    column_exprs["created_at"] = time_literal(run_at)
    return features.withColumns(column_exprs).sortWithinPartitions("customer_id")
