"""Data quality checks and summary reports for a loaded listings table."""

import itertools
import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from ledgerloft.functions.moments import Summary
from ledgerloft.functions.names import alias_columns, quoted
from ledgerloft.functions.numbers import finite, nan_to_null
from ledgerloft.functions.text import lower_ascii
from ledgerloft.listings.cleaning import default_value
from ledgerloft.listings.training_set import (
    PRICE_BOUNDS,
    final_price,
    is_luxe,
    property_type,
    training_set,
    filter_by_price_bounds,
)
from ledgerloft.operators.ordering import exact_median
from ledgerloft.sources.datasets import create_small_df
from ledgerloft.sources.folders import materialize

SEGMENT = ("property_type", "is_desert", "is_luxe")

_GRAND_TOTAL_MARKERS = {"property_type": "all", "is_desert": -1, "is_luxe": -1}
_CLIPPED_SCHEMA = "property_type string, listings long, kept long, rounds int, low_price double, high_price double"


def load_totals(listings: DataFrame) -> DataFrame:
    """Return one row of counts for comparing loads: rows, distinct IDs and non-nulls in feed columns."""
    return listings.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("listing_id").alias("distinct_ids"),
        F.count("title").alias("titled_rows"),
        F.count("luxe_name").alias("luxe_rows"),
        F.count("desert_price").alias("desert_rows"),
    )


def column_profile(listings: DataFrame) -> DataFrame:
    """Return the row, null, default-value and distinct-value counts for each column."""

    def cast_to_string(field: StructField) -> Column:
        value = F.col(quoted(field.name))
        if field.dataType == DoubleType():
            # Adding zero normalizes -0.0 to 0.0.
            value = nan_to_null(value) + 0.0
        return value.cast("string")

    column_names = listings.columns
    long_df = listings.select(
        F.posexplode(F.array(*map(cast_to_string, listings.schema))).alias(
            "place", "value"
        )
    )
    defaults = F.array(*[default_value(name).cast("string") for name in column_names])
    value = F.col("value")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")))

    profile_df = (
        long_df.groupBy("place", "value")
        .count()
        .groupBy("place")
        .agg(
            F.sum("count").alias("row_count"),
            count_rows_where(value.isNull()).alias("null_rows"),
            count_rows_where(value == F.get(defaults, "place")).alias("default_rows"),
            F.count(value).alias("distinct_values"),
        )
    )
    columns_df = create_small_df(
        listings.sparkSession, enumerate(column_names), "place int, column_name string"
    )
    return columns_df.join(profile_df, "place", "left").drop("place").fillna(0)


def price_filter_outcomes(listings: DataFrame) -> DataFrame:
    """Count the listings that pass the price filter and those dropped for each reason."""
    low, high = PRICE_BOUNDS
    source = (
        F.when(finite(F.col("desert_price")).isNotNull(), "desert")
        .when(final_price().isNotNull(), "regular")
        .otherwise("none")
    )
    outcome = (
        F.when(final_price().isNull(), "no_price")
        .when(final_price() <= low, "too_low")
        .when(final_price() >= high, "too_high")
        .otherwise("kept")
    )
    return (
        listings.groupBy(
            source.alias("price_source"),
            is_luxe().alias("is_luxe"),
            outcome.alias("outcome"),
        )
        .agg(F.count("*").alias("listings"))
        .withColumn("share", F.col("listings") / listings.agg(F.count("*")).scalar())
    )


def property_types(listings: DataFrame, indicator_prefix: str) -> DataFrame:
    """Index the training set's property types and count titles whose type changes when lowercased."""
    title = F.col("title")
    types_df = (
        filter_by_price_bounds(listings)
        .select(
            property_type(title).alias("property_type"),
            property_type(lower_ascii(title)).alias("type_in_any_case"),
        )
        .groupBy("property_type")
        .agg(
            F.count("*").alias("listings"),
            F.count_if(F.col("property_type") != F.col("type_in_any_case")).alias(
                "case_dependent"
            ),
        )
    )
    # The collected array is small: at most one type per keyword, plus the default.
    sorted_df = types_df.agg(
        F.sort_array(F.collect_list(F.struct(*types_df.columns))).alias("types")
    )
    return sorted_df.select(F.posexplode("types").alias("type_index", "type")).select(
        "type.property_type",
        "type_index",
        F.concat(F.lit(indicator_prefix), "type.property_type").alias("indicator_name"),
        "type.listings",
        "type.case_dependent",
    )


def price_summary(listings: DataFrame) -> DataFrame:
    """Summarize prices by segment, with per-type subtotals and a grand total marked by -1 and 'all'."""
    beds = F.col("number_of_beds")
    rating = F.col("rating")
    price = F.col("final_price")
    measures = {
        "listings": F.lit(1),
        "beds": F.when(beds > 0, beds),
        "price_of_beds": F.when(beds > 0, price),
        "rated": F.when(rating > 0, 1),
        "rating_sum": F.when(rating > 0, rating),
    }
    # Pre-aggregate by price so the grouping sets replicate only distinct prices.
    by_price_df = materialize(
        training_set(listings)
        .groupBy("final_price", *SEGMENT)
        .agg(*[F.sum(value).alias(name) for name, value in measures.items()])
        .groupingSets(
            [
                ["final_price", *SEGMENT],
                ["final_price", "property_type"],
                ["final_price"],
            ],
            "final_price",
            *SEGMENT,
        )
        .agg(*[F.sum(name).alias(name) for name in measures])
        .fillna(_GRAND_TOTAL_MARKERS)
    )
    # Ensure the grand total row exists even when the input is empty.
    total_df = listings.sparkSession.range(1).select(
        *alias_columns(_GRAND_TOTAL_MARKERS | {"listings": 0})
    )
    grouped = by_price_df.unionByName(total_df, allowMissingColumns=True).groupBy(
        *SEGMENT
    )
    summary_df = grouped.agg(
        F.sum("listings").alias("listings"),
        (F.sum(price * F.col("listings")) / F.sum("listings")).alias("mean_price"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        (F.sum("price_of_beds") / F.sum("beds")).alias("price_per_bed"),
        (F.sum("rating_sum") / F.sum("rated")).alias("mean_rating"),
    )
    medians_df = exact_median(
        by_price_df, SEGMENT, "final_price", "listings", "median_price"
    )
    return summary_df.join(medians_df, list(SEGMENT), "left").select(
        *SEGMENT,
        "listings",
        "mean_price",
        "median_price",
        "min_price",
        "max_price",
        "price_per_bed",
        "mean_rating",
    )


def clipped_price_ranges(listings: DataFrame, deviations: float = 3.0) -> DataFrame:
    """Return each property type's price range after iterative sigma clipping of log prices.

    The retained prices always form an interval, so each iteration is one aggregation over the distinct
    prices of all unconverged types, and only two bounds per type carry over to the next iteration.
    """
    price_counts_df = materialize(
        training_set(listings, bounds=(0, math.inf))
        .groupBy("property_type", "final_price")
        .count()
    )
    agg_exprs = _log_price_statistics()
    remaining_df = price_counts_df
    initial_counts = {}
    results = {}
    for iteration in itertools.count():
        clip_filters = []
        for row in remaining_df.groupBy("property_type").agg(*agg_exprs).collect():
            type_name = row.property_type
            initial_counts.setdefault(type_name, row.listings)
            results[type_name] = (
                type_name,
                initial_counts[type_name],
                row.listings,
                iteration,
                row.cheapest,
                row.dearest,
            )
            # Add a tolerance so floating-point error cannot exclude a price exactly on the boundary.
            threshold = deviations * row.std + 1e-12
            low = math.expm1(row.mean - threshold)
            high = math.expm1(row.mean + threshold)
            if row.cheapest < low or row.dearest > high:
                in_bounds = F.col("final_price").between(
                    max(low, row.cheapest), min(high, row.dearest)
                )
                clip_filters.append((F.col("property_type") == type_name) & in_bounds)
        if not clip_filters:
            return create_small_df(
                listings.sparkSession, results.values(), _CLIPPED_SCHEMA
            )
        remaining_df = price_counts_df.filter(reduce(operator.or_, clip_filters))


def _log_price_statistics() -> list[Column]:
    log_price_stats = Summary.repeated(F.log1p("final_price"), F.col("count")).merge()
    return [
        log_price_stats.count.alias("listings"),
        log_price_stats.mean.alias("mean"),
        log_price_stats.population_std.alias("std"),
        F.min("final_price").alias("cheapest"),
        F.max("final_price").alias("dearest"),
    ]
