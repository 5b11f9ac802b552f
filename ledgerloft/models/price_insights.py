"""Feature importance, error analysis and prediction explanations for the price model."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloft.functions.names import alias_columns
from ledgerloft.functions.numbers import clamp, round_to_cents
from ledgerloft.listings.reports import SEGMENT
from ledgerloft.models.forest import Forest
from ledgerloft.models.price import (
    PRICE_INPUTS,
    REPORTED_IMPORTANCE,
    can_be_scored,
    prediction_in_dollars,
    request_inputs,
    with_predicted_price,
)
from ledgerloft.operators.ordering import top_per_key
from ledgerloft.operators.reshaping import stack_columns
from ledgerloft.operators.skew import repartition_for_parallelism, join_lookup
from ledgerloft.sources.datasets import create_small_df
from ledgerloft.sources.folders import materialize

PARTIAL_DEPENDENCE_GRID = {
    "number_of_beds": range(1, 9),
    "is_desert": (0, 1),
    "is_luxe": (0, 1),
}


def ranked_importances(spark: SparkSession, forest: Forest) -> DataFrame:
    """Rank features by importance, flagging those at or above `REPORTED_IMPORTANCE` as `reported`."""
    rows = [
        (name, importance, rank, importance >= REPORTED_IMPORTANCE)
        for rank, (name, importance) in enumerate(forest.importances(), start=1)
    ]
    schema = "feature string, importance double, importance_rank int, reported boolean"
    return create_small_df(spark, rows, schema)


def errors_by_segment(forest: Forest, df: DataFrame) -> DataFrame:
    """Compute each segment's listing count and mean price over all rows, plus its test split errors."""
    is_test = F.col("split") == "test"
    error = F.when(is_test, F.col("predicted_price") - F.col("final_price"))
    return (
        with_predicted_price(forest, df)
        .groupBy(*SEGMENT)
        .agg(
            F.count("*").alias("listings"),
            F.avg("final_price").alias("mean_price"),
            F.count(error).alias("test_rows"),
            F.avg(F.abs(error)).alias("dollar_mae"),
            F.avg(error).alias("dollar_bias"),
            F.avg(F.when(is_test, F.col("prediction") - F.col("label"))).alias(
                "log_bias"
            ),
        )
    )


def partial_dependence(
    forest: Forest,
    df: DataFrame,
    grid: Mapping[str, Sequence[int]] = PARTIAL_DEPENDENCE_GRID,
) -> DataFrame:
    """Compute the mean predicted price of all listings, fixing one feature at a time to each grid value.

    Identical features give identical predictions, so each distinct combination is scored once and
    weighted by its row count.
    """
    scenarios = [
        F.struct(F.lit(name).alias("feature"), F.lit(value).alias("set_value"))
        for name in grid
        for value in grid[name]
    ]
    overrides = {
        name: F.when(F.col("feature") == name, F.col("set_value")).otherwise(
            F.col(name)
        )
        for name in grid
    }
    input_cols = forest.layout.columns
    distinct_df = repartition_for_parallelism(
        df.groupBy(*input_cols).count(), *input_cols
    )
    scenarios_df = distinct_df.select("*", F.inline(F.array(*scenarios))).withColumns(
        overrides
    )
    weight = F.col("count")
    return (
        forest.predict(scenarios_df)
        .groupBy("feature", "set_value")
        .agg(
            F.sum(weight).alias("listings"),
            (F.sum(weight * prediction_in_dollars()) / F.sum(weight)).alias(
                "mean_predicted_price"
            ),
        )
    )


def bargains(forest: Forest, df: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the `top_n` listings per property type with the lowest actual-to-predicted price ratio."""
    scored_df = (
        with_predicted_price(forest, df)
        .withColumn("predicted_price", round_to_cents(F.col("predicted_price")))
        .withColumn("price_ratio", F.try_divide("final_price", "predicted_price"))
    )
    order = [F.asc_nulls_last("price_ratio"), F.asc("listing_id")]
    return top_per_key(scored_df, "property_type", order, top_n, "bargain_rank").select(
        "property_type",
        "bargain_rank",
        "listing_id",
        "final_price",
        "predicted_price",
        "price_ratio",
    )


def prediction_intervals(
    forest: Forest, df: DataFrame, requests: DataFrame, coverage: float = 0.8
) -> DataFrame:
    """Return each distinct request's predicted price and a prediction interval at the given `coverage`.

    The bounds come from residual quantiles on the test split of `df`. Residuals are computed in
    log space, so the interval widens with the price.
    """
    tail_prob = (1 - coverage) / 2
    test_df = with_predicted_price(forest, df.filter("split = 'test'"))
    quantiles = F.percentile_approx(
        F.col("label") - F.col("prediction"), [tail_prob, 1 - tail_prob]
    )
    lower_offset, upper_offset = test_df.agg(quantiles).first()[0]

    def offset_price(log_offset: float) -> Column:
        return round_to_cents(
            clamp(F.expm1(F.col("prediction") + log_offset), 0.0, math.inf)
        )

    return (
        with_predicted_price(forest, request_inputs(requests))
        .select(
            "request_id",
            can_be_scored().alias("scored"),
            offset_price(lower_offset).alias("low_price"),
            offset_price(0.0).alias("predicted_price"),
            offset_price(upper_offset).alias("high_price"),
        )
        .distinct()
    )


def request_skew(train_df: DataFrame, requests: DataFrame) -> DataFrame:
    """Measure training-serving skew by comparing distinct requests with each feature's training stats."""
    layout = PRICE_INPUTS.with_levels_of(train_df)
    features = list(layout.values().values())
    value = F.col("value")
    stats_df = (
        stack_columns(train_df, features)
        .groupBy("place")
        .agg(F.avg(value), F.min(value), F.max(value))
    )
    stats_by_index = {index: statistics for index, *statistics in stats_df.collect()}
    # One row per feature, so it is always small enough to broadcast.
    train_stats_df = create_small_df(
        train_df.sparkSession,
        [
            (index, name, *stats_by_index.get(index, [None] * 3))
            for index, name in enumerate(layout.names)
        ],
        "place int, feature string, training_mean double, training_min double, training_max double",
    )
    in_range = value.between(F.col("training_min"), F.col("training_max"))
    request_stats_df = (
        stack_columns(
            request_inputs(requests).filter(can_be_scored()).distinct(), features
        )
        .join(F.broadcast(train_stats_df), "place")
        .groupBy("place")
        .agg(
            F.count("*").alias("requests"),
            F.avg(value).alias("request_mean"),
            F.count_if(~in_range).alias("out_of_range"),
        )
    )
    comparison_df = train_stats_df.join(request_stats_df, "place", "left").drop("place")
    return comparison_df.fillna(0, ["requests", "out_of_range"])


def typical_listing(df: DataFrame) -> dict:
    """Return the most frequent combination of non-rating features, with its mean known rating."""
    group_cols = [name for name in PRICE_INPUTS.columns if name != "rating"]
    mean_rating = F.coalesce(
        F.round(F.avg(F.when(F.col("rating") > 0, F.col("rating"))), 2), F.lit(0.0)
    )
    groups_df = df.groupBy(*group_cols).agg(
        F.count("*").alias("size"), mean_rating.alias("rating")
    )
    return groups_df.orderBy(F.desc("size"), *group_cols).drop("size").first().asDict()


def explain(
    forest: Forest, requests: DataFrame, baseline: Mapping[str, object]
) -> DataFrame:
    """Attribute the price difference between each request and a `baseline` listing to the features.

    Contributions are exact Shapley values in dollars: the price change from switching a feature
    from its baseline value to the request's, averaged over all feature orderings. The contributions
    and base price sum to the unrounded prediction. Five features give 32 coalitions, encoded as
    bitmasks, which are scored once per distinct feature combination.
    """
    input_cols = forest.layout.columns
    coalitions = list(range(1 << len(input_cols)))
    inputs_df = request_inputs(requests)
    distinct_df = repartition_for_parallelism(
        inputs_df.filter(can_be_scored()).select(*input_cols).distinct(), *input_cols
    )

    def mask_feature(bit: int, name: str) -> Column:
        return F.when(F.bit_get("mixture", F.lit(bit)) == 1, F.col(name)).otherwise(
            baseline[name]
        )

    coalitions_df = distinct_df.withColumn(
        "mixture", F.explode(F.lit(coalitions))
    ).withColumns(
        {"asked": F.struct(*input_cols)}
        | {name: mask_feature(bit, name) for bit, name in enumerate(input_cols)}
    )

    def sum_weighted_prices(weights: list[float]) -> Column:
        return F.sum(F.get(F.lit(weights), "mixture") * prediction_in_dollars())

    def get_coalition_price(coalition: int) -> Column:
        return F.max(F.when(F.col("mixture") == coalition, prediction_in_dollars()))

    agg_exprs = {"base_price": get_coalition_price(coalitions[0])}
    for bit, name in enumerate(input_cols):
        weights = [
            _shapley_weight(coalition, bit, len(input_cols)) for coalition in coalitions
        ]
        agg_exprs[f"{name}_contribution"] = F.round(sum_weighted_prices(weights), 9)
    agg_exprs["predicted_price"] = round_to_cents(get_coalition_price(coalitions[-1]))
    contributions_df = (
        forest.predict(coalitions_df)
        .groupBy("asked")
        .agg(*alias_columns(agg_exprs))
        .select("asked.*", *agg_exprs)
    )
    return join_lookup(
        inputs_df.distinct(), materialize(contributions_df), input_cols
    ).select("request_id", can_be_scored().alias("scored"), *agg_exprs)


def _shapley_weight(coalition: int, bit: int, num_features: int) -> float:
    """Return the signed weight of a coalition's price in the Shapley value of the feature at `bit`."""
    in_coalition = coalition >> bit & 1
    num_other_members = coalition.bit_count() - in_coalition
    return (1 if in_coalition else -1) / (
        num_features * math.comb(num_features - 1, num_other_members)
    )
