"""Latest, point-in-time and full-history queries over feature versions (one per customer and run)."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloft.functions.numbers import finite
from ledgerloft.functions.times import whole_days
from ledgerloft.operators.as_of import Timeline, match_as_of
from ledgerloft.operators.ordering import last_per_key
from ledgerloft.operators.skew import join_lookup
from ledgerloft.operators.slicing import slice_groups
from ledgerloft.sources.folders import materialize
from ledgerloft.sources.sorted_files import read_with_row_numbers, write_sorted

# Sort key for a customer's versions; higher values are newer.
VERSION_ORDER = ("created_at", "feature_id")


def get_feature_names(store: DataFrame) -> list[str]:
    """Return the store's column names, excluding those that identify a version."""
    return [
        name for name in store.columns if name not in ("customer_id", *VERSION_ORDER)
    ]


def newest_first_order() -> list[Column]:
    """Return the sort expressions that order versions newest first."""
    return [F.desc(name) for name in VERSION_ORDER]


def filter_by_customers(
    store: DataFrame, customers: DataFrame | Iterable[str] | None
) -> DataFrame:
    """Return all versions for the customers in a list or in a DataFrame's `customer_id` column.

    `None`, an empty list or an empty DataFrame selects every customer.
    """
    if isinstance(customers, DataFrame):
        if customers.isEmpty():
            return store
        customer_keys = customers.select("customer_id").distinct()
        return join_lookup(store, customer_keys, ["customer_id"], "left_semi").select(
            *store.columns
        )
    customer_ids = [customers] if isinstance(customers, str) else list(customers or ())
    return (
        store.filter(F.col("customer_id").isin(customer_ids)) if customer_ids else store
    )


def export_newest_first(store: DataFrame, location: str) -> DataFrame:
    """Write versions to a new directory, newest first, and read them back with their `row_position`."""
    write_sorted(store, newest_first_order(), location)
    return read_with_row_numbers(store.sparkSession, location, "row_position")


def get_latest_versions(store: DataFrame, count_name: str | None = None) -> DataFrame:
    """Return each customer's latest row, with their version count in column `count_name` if given."""
    return last_per_key(store, "customer_id", VERSION_ORDER, count_name)


def join_point_in_time(lookups: DataFrame, store: DataFrame) -> DataFrame:
    """Join each distinct lookup to the latest version as of its `asked_at`, if any.

    Only ids and timestamps are sorted. The wide feature rows are joined afterwards by id.
    """
    distinct_lookups = materialize(
        lookups.select("lookup_id", "customer_id", "asked_at").distinct()
    )
    matches = match_as_of(
        Timeline(distinct_lookups, "asked_at", "lookup_id"),
        Timeline(store, "created_at", "feature_id"),
        "customer_id",
    )
    return join_lookup(
        materialize(matches), store.drop("customer_id"), ["feature_id"]
    ).select(
        *matches.columns,
        *get_feature_names(store),
        "created_at",
        whole_days(F.col("created_at"), F.col("asked_at")).alias("age_days"),
    )


def compute_validity_periods(store: DataFrame) -> DataFrame:
    """Compute each version's validity period (SCD type 2) and its change in spend and top category."""
    history = slice_groups(store, ["customer_id"], VERSION_ORDER)
    amount = finite(F.col("avg_transaction_amount"))
    category = F.col("most_frequent_category")
    changes = history.with_columns(
        {
            "valid_to": F.lead("created_at").over(history.window),
            "avg_amount_change": amount - F.lag(amount).over(history.window),
            "same_category": category.eqNullSafe(F.lag(category).over(history.window)),
        },
        before=1,
        after=1,
    )
    return history.with_running(changes, sums={"version_no": F.lit(1)}).select(
        "feature_id",
        "customer_id",
        "version_no",
        F.col("created_at").alias("valid_from"),
        "valid_to",
        "avg_amount_change",
        ((F.col("version_no") > 1) & ~F.col("same_category")).alias("category_changed"),
    )


def drop_unchanged_versions(store: DataFrame) -> DataFrame:
    """Drop versions whose features are identical to the customer's previous version."""
    history = slice_groups(store, ["customer_id"], VERSION_ORDER)
    features = F.struct(*get_feature_names(store))
    is_unchanged = features.eqNullSafe(F.lag(features).over(history.window))
    flagged = history.with_columns({"_repeats": is_unchanged}, before=1)
    return flagged.filter("NOT _repeats").select(*store.columns)
