"""Queries that prepare, train and apply the customer spend models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloft import workflows
from ledgerloft.models import spend
from ledgerloft.models.segments import segment_customers
from ledgerloft.operators.holdout import with_split
from ledgerloft.plans.run_times import FORECAST_QUARTER, RUN_AT
from ledgerloft.plans.store import read_store
from ledgerloft.plans.transactions import read_transactions
from ledgerloft.sources.datasets import create_small_df
from ledgerloft.sources.folders import new_work_folder


def spend_training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the feature names and return the label and features of every stored version."""
    labelled_df = spend.build_labelled_features(read_store(spark, data_dir))
    layout = spend.SPEND_INPUTS.with_levels_of(labelled_df)
    layout.save(spark, new_work_folder(spark, "spend-inputs"))
    return labelled_df.select("feature_id", "label", layout.array().alias("features"))


def customer_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feature store 80/20, keeping all of a customer's versions in the same split."""
    return spend.split_by_customer(
        read_store(spark, data_dir).select("feature_id", "customer_id")
    )


def train_spend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then return each stored version's prediction with holdout metrics."""
    training = spend.train(
        read_store(spark, data_dir), new_work_folder(spark, "spend-model")
    )
    return _predictions(training, "feature_id", "customer_id")


def spend_top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spend model's five most important features."""
    top_features = spend.fit(_read_split_features(spark, data_dir)).importances()[
        : spend.TOP_FEATURES
    ]
    rows = [(rank, *pair) for rank, pair in enumerate(top_features, start=1)]
    return create_small_df(
        spark, rows, "importance_rank int, feature string, importance double"
    )


def score_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a model, then predict each customer's spend."""
    location = new_work_folder(spark, "spend-model")
    spend.fit(_read_split_features(spark, data_dir)).save(spark, location)
    return spend.score_customers(location, read_store(spark, data_dir))


def transactions_to_spend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from the transaction history and return each customer's prediction."""
    location = new_work_folder(spark, "spend")
    training = workflows.run_spend_training_pipeline(
        read_transactions(spark, data_dir), location, RUN_AT
    )
    return _predictions(training, "customer_id")


def forecast_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's mean purchase amount in a quarter and its forecast from prior history."""
    location = new_work_folder(spark, "forecast-model")
    training = spend.forecast(
        read_transactions(spark, data_dir), *FORECAST_QUARTER, location
    )
    return training.scored.select(
        "customer_id", "history_rows", "split", "label", "prediction"
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of eight segments and compute the distance to its centroid."""
    return segment_customers(read_store(spark, data_dir))


def _read_split_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_split(
        spend.build_labelled_features(read_store(spark, data_dir)), "feature_id"
    )


def _predictions(training: spend.SpendTraining, *id_cols: str) -> DataFrame:
    return training.scored.select(
        *id_cols,
        "split",
        "label",
        "prediction",
        F.lit(training.test_mse).alias("test_mse"),
        F.lit(training.test_r2).alias("test_r2"),
    )
