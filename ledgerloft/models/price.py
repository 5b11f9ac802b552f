"""Nightly price model: a random forest trained on log-transformed listing prices."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ledgerloft.functions.metrics import (
    mean_absolute_error,
    mean_squared_error,
    r_squared,
)
from ledgerloft.functions.numbers import finite, flag, round_to_cents
from ledgerloft.listings.training_set import training_set
from ledgerloft.models.forest import Examples, Forest, ForestSettings
from ledgerloft.models.inputs import InputLayout
from ledgerloft.operators.holdout import with_split
from ledgerloft.reporting import log_message, log_list
from ledgerloft.sources.folders import materialize
from ledgerloft.sources.schemas import require_columns

PRICE_INPUTS = InputLayout(
    numeric=("number_of_beds", "rating", "is_desert", "is_luxe"),
    category="property_type",
    prefix="PROPERTY_",
)
PRICE_FOREST = ForestSettings(min_leaf_rows=2, pools_per_input=16)

DEFAULT_PROPERTY_TYPE = "house"
REPORTED_IMPORTANCE = 0.01


@dataclass(frozen=True)
class PriceTraining:
    """Training result: the model, all listings with their `split` and prediction, and per-split metrics."""

    forest: Forest
    scored: DataFrame
    metrics: dict[str, Row]


def build_labelled_listings(
    listings: DataFrame, keep: Sequence[Column] = ()
) -> DataFrame:
    """Build the training set with `label` = ln(1 + price), which reduces the right skew of prices."""
    df = training_set(listings, keep=keep).drop("regular_price")
    return df.withColumn("label", F.log1p("final_price"))


def split_listings(listings: DataFrame) -> DataFrame:
    """Build the labelled dataset with an 80/20 train/test split, reading listing text only once."""
    return with_split(materialize(build_labelled_listings(listings)), "listing_id")


def fit_layout(rows: DataFrame) -> InputLayout:
    """Fit the property type levels on all rows and the scaler on the training split only."""
    return PRICE_INPUTS.with_levels_of(rows).with_scaling_of(
        rows.filter("split = 'train'")
    )


def fit(rows: DataFrame, settings: ForestSettings = PRICE_FOREST) -> Forest:
    """Fit the forest on the training split of `rows`."""
    train_df = rows.filter("split = 'train'")
    layout = fit_layout(rows)
    return Forest.fit(
        Examples.of(train_df, layout, "listing_id", settings.pools_per_input), settings
    )


def prediction_in_dollars() -> Column:
    """Convert the log-space `prediction` to dollars."""
    return F.expm1("prediction")


def with_predicted_price(forest: Forest, rows: DataFrame) -> DataFrame:
    """Add the `prediction` in log space and the unrounded `predicted_price` in dollars.

    The features have low cardinality, so batch input is scored once per distinct combination.
    """
    scored_df = (
        forest.predict(rows) if rows.isStreaming else forest.predict_repeating(rows)
    )
    return scored_df.withColumn("predicted_price", prediction_in_dollars())


def error_columns() -> list[Column]:
    """Return aggregates for scored rows: row count, log-space `mse` and `r2`, and MAE in dollars."""
    label = F.col("label")
    prediction = F.col("prediction")
    return [
        F.count("*").alias("row_count"),
        mean_squared_error(label, prediction).alias("mse"),
        r_squared(label, prediction).alias("r2"),
        mean_absolute_error(F.col("final_price"), prediction_in_dollars()).alias(
            "dollar_mae"
        ),
    ]


def evaluate(forest: Forest, rows: DataFrame) -> PriceTraining:
    """Score `rows`, then log per-split metrics and the most important features."""
    scored_df = materialize(with_predicted_price(forest, rows))
    metrics = {
        row.split: row
        for row in scored_df.groupBy("split").agg(*error_columns()).collect()
    }
    for row in metrics.values():
        log_message(
            "%s: R squared %.3f, mean error $%.2f", row.split, row.r2, row.dollar_mae
        )
    top_features = [
        pair for pair in forest.importances() if pair[1] >= REPORTED_IMPORTANCE
    ]
    log_list(
        "important features",
        [f"{name}: {importance:.1%}" for name, importance in top_features],
    )
    return PriceTraining(forest, scored_df, metrics)


def train(
    listings: DataFrame, model_path: str, settings: ForestSettings = PRICE_FOREST
) -> PriceTraining:
    """Train, evaluate and save the price model, replacing any existing model at `model_path`."""
    split_df = split_listings(listings)
    forest = fit(split_df, settings)
    forest.save(listings.sparkSession, model_path)
    return evaluate(forest, split_df)


def retrain(
    listings: DataFrame, model_path: str, settings: ForestSettings = PRICE_FOREST
) -> DataFrame:
    """Retrain on `listings`, replace the saved model and compare both models on the new test split."""
    spark = listings.sparkSession
    old_model = Forest.load(spark, model_path)
    split_df = split_listings(listings)
    fit(split_df, settings).save(spark, model_path)
    new_model = Forest.load(spark, model_path)

    def compute_metrics(name: str, forest: Forest) -> DataFrame:
        metrics_df = forest.predict(split_df.filter("split = 'test'")).agg(
            *error_columns()
        )
        return metrics_df.select(
            F.lit(name).alias("model"),
            F.lit(forest.training_rows).cast("long").alias("train_rows"),
            F.col("row_count").alias("test_rows"),
            F.col("r2").alias("test_r2"),
            F.col("dollar_mae").alias("test_mae"),
        )

    return compute_metrics("old", old_model).unionByName(
        compute_metrics("new", new_model)
    )


def request_inputs(requests: DataFrame) -> DataFrame:
    """Map requests to the training set's feature columns.

    A null or missing property type defaults to house; the desert and luxe flags default to false.
    """
    require_columns(requests, ["request_id", "beds", "rating"], "price requests")

    def get_or_default(name: str, default: object) -> Column:
        return (
            F.coalesce(name, F.lit(default))
            if name in requests.columns
            else F.lit(default)
        )

    return requests.select(
        "request_id",
        finite(F.col("beds").cast("double")).alias("number_of_beds"),
        finite(F.col("rating").cast("double")).alias("rating"),
        flag(get_or_default("is_desert", False)).alias("is_desert"),
        flag(get_or_default("is_luxe", False)).alias("is_luxe"),
        get_or_default("property_type", DEFAULT_PROPERTY_TYPE).alias("property_type"),
    )


def can_be_scored() -> Column:
    """Check that beds and rating, the two features without defaults, are non-null."""
    return F.col("number_of_beds").isNotNull() & F.col("rating").isNotNull()


def align_requests(requests: DataFrame, layout: InputLayout) -> DataFrame:
    """Return each distinct request's unscaled features in training order, with a `known_type` flag."""
    return (
        request_inputs(requests)
        .distinct()
        .select(
            "request_id",
            F.col("property_type").isin(*layout.levels).alias("known_type"),
            F.when(can_be_scored(), layout.raw_array()).alias("features"),
        )
    )


def quote(forest: Forest, requests: DataFrame) -> DataFrame:
    """Predict prices, rounded to cents, for batch or streaming requests without deduplicating retries."""
    return with_predicted_price(forest, request_inputs(requests)).select(
        "request_id",
        "property_type",
        can_be_scored().alias("scored"),
        round_to_cents(F.col("predicted_price")).alias("predicted_price"),
    )


def score_requests(model_path: str, requests: DataFrame) -> DataFrame:
    """Score requests with the model saved at `model_path` and deduplicate the results."""
    forest = Forest.load(requests.sparkSession, model_path)
    return quote(forest, requests).distinct()
