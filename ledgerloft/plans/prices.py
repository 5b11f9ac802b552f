"""Queries that prepare, train, apply and inspect the price model."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloft import workflows
from ledgerloft.functions.times import time_literal
from ledgerloft.listings.loading import validate_feeds
from ledgerloft.listings.training_set import training_set
from ledgerloft.models import comparables, price, price_baselines, price_insights
from ledgerloft.plans.listings import read_feeds, read_listing_files, read_listings
from ledgerloft.plans.run_times import BASELINE_TEST_START, RUN_AT
from ledgerloft.sources.datasets import read_dataset, create_small_df
from ledgerloft.sources.folders import new_work_folder


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the listings to be priced."""
    return read_dataset(spark, data_dir, "price_requests")


def save_price_model(spark: SparkSession, data_dir: str) -> str:
    """Train the model on the stored listings, save it and return its directory."""
    location = new_work_folder(spark, "price-model")
    price.fit(_read_split_listings(spark, data_dir)).save(spark, location)
    return location


def price_training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the feature layout and return each listing's split, label, and raw and scaled features."""
    listings = _read_split_listings(spark, data_dir)
    layout = price.fit_layout(listings)
    layout.save(spark, new_work_folder(spark, "price-inputs"))
    return listings.select(
        "listing_id",
        "split",
        "label",
        layout.raw_array().alias("features"),
        layout.array().alias("scaled_features"),
    )


def align_price_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's features in the order used for training."""
    layout = price.PRICE_INPUTS.with_levels_of(
        training_set(read_listings(spark, data_dir))
    )
    return price.align_requests(read_requests(spark, data_dir), layout)


def request_training_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature skew between the requests and the training set."""
    training_df = training_set(read_listings(spark, data_dir))
    return price_insights.request_skew(training_df, read_requests(spark, data_dir))


def train_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then return each listing's predicted price with its split's metrics."""
    training = price.train(
        read_listings(spark, data_dir), new_work_folder(spark, "price-model")
    )
    metrics = [(row.split, row.r2, row.dollar_mae) for row in training.metrics.values()]
    metrics_df = create_small_df(
        spark, metrics, "split string, split_r2 double, split_mae double"
    )
    return training.scored.join(F.broadcast(metrics_df), "split").select(
        "listing_id", "split", "final_price", "predicted_price", "split_r2", "split_mae"
    )


def score_price_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a model, then predict a price for each request."""
    return price.score_requests(
        save_price_model(spark, data_dir), read_requests(spark, data_dir)
    )


def price_request_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's predicted price with an 80% prediction interval."""
    listings = _read_split_listings(spark, data_dir)
    return price_insights.prediction_intervals(
        price.fit(listings), listings, read_requests(spark, data_dir)
    )


def comparable_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five stored listings most similar to each request, to compare estimates with real prices."""
    return comparables.comparable_listings(
        read_listings(spark, data_dir), read_requests(spark, data_dir)
    )


def retrain_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the new feeds and compare the saved and retrained models on the same holdout set."""
    valid_df = validate_feeds(read_feeds(spark, data_dir)).accepted
    listings = valid_df.withColumn("listing_id", F.concat_ws(":", "feed", "row_no"))
    return price.retrain(listings, save_price_model(spark, data_dir))


def listing_files_to_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pricing pipeline from CSV files and return priced requests with run metrics."""
    run = workflows.run_pricing_pipeline(
        read_listing_files(spark, data_dir),
        read_requests(spark, data_dir),
        new_work_folder(spark, "pricing"),
        run=RUN_AT.isoformat(),
    )
    return run.prices.drop("property_type").withColumns(
        {
            "loaded_rows": F.lit(run.loaded_rows).cast("long"),
            "usable_rows": F.lit(run.usable_rows).cast("long"),
            "test_rows": F.lit(run.test_rows).cast("long"),
            "test_r2": F.lit(run.test_r2).cast("double"),
        }
    )


def price_baseline_metrics(
    spark: SparkSession, data_dir: str, tests_from: date = BASELINE_TEST_START
) -> DataFrame:
    """Evaluate a group-mean baseline trained on listings dated before `tests_from`."""
    split = F.when(F.col("listing_date") >= time_literal(tests_from), "test").otherwise(
        "train"
    )
    listings = price.build_labelled_listings(
        read_listings(spark, data_dir), keep=[split.alias("split")]
    )
    return price_baselines.group_mean_errors(listings)


def price_linear_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge regression on the random forest's features and return its coefficients."""
    return price_baselines.ridge_coefficients(read_listings(spark, data_dir))


def tune_price_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three-fold cross-validation over two tree depths and two leaf sizes."""
    return price_baselines.cross_validate(read_listings(spark, data_dir))


def price_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the price model's features by importance."""
    return price_insights.ranked_importances(
        spark, price.fit(_read_split_listings(spark, data_dir))
    )


def price_errors_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's holdout errors by property type, desert flag and luxe flag."""
    listings = _read_split_listings(spark, data_dir)
    return price_insights.errors_by_segment(price.fit(listings), listings)


def price_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the partial dependence of predicted price on bed count, desert flag and luxe flag."""
    listings = _read_split_listings(spark, data_dir)
    return price_insights.partial_dependence(price.fit(listings), listings)


def underpriced_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty listings per property type priced furthest below the model's prediction."""
    listings = _read_split_listings(spark, data_dir)
    return price_insights.bargains(price.fit(listings), listings)


def explain_price_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each prediction into a typical listing's price plus per-feature dollar contributions."""
    listings = _read_split_listings(spark, data_dir)
    model = price.fit(listings)
    baseline = price_insights.typical_listing(listings)
    return price_insights.explain(model, read_requests(spark, data_dir), baseline)


def _read_split_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return price.split_listings(read_listings(spark, data_dir))
