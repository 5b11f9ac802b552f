"""Baseline models and hyperparameter search for benchmarking the price model."""

import dataclasses
from collections.abc import Sequence
from itertools import product
from statistics import fmean

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ledgerloft.errors import TrainingDataError
from ledgerloft.functions.moments import Summary
from ledgerloft.models.forest import Examples, Forest, ForestSettings
from ledgerloft.models.price import (
    PRICE_FOREST,
    PRICE_INPUTS,
    error_columns,
    build_labelled_listings,
)
from ledgerloft.operators.holdout import with_folds
from ledgerloft.operators.scaling import Scaler
from ledgerloft.operators.skew import join_lookup
from ledgerloft.session import run_concurrently
from ledgerloft.sources.datasets import create_small_df
from ledgerloft.sources.folders import materialize

BASELINE_GROUP = ("number_of_beds", "is_desert", "is_luxe")


def group_mean_errors(df: DataFrame) -> DataFrame:
    """Compute per-split metrics for a baseline that predicts the training mean by beds and flags.

    Unseen groups fall back to the global training mean, or to 0 if the training split is empty.
    """
    group_stats_df = materialize(
        df.filter("split = 'train'")
        .groupBy(*BASELINE_GROUP)
        .agg(Summary.of(F.col("label")).pack().alias("labels"))
    )
    label_stats = Summary.unpack("labels")
    global_mean = group_stats_df.agg(label_stats.merge().mean).scalar()
    group_means_df = group_stats_df.select(
        *BASELINE_GROUP, label_stats.mean.alias("group_mean")
    )
    return (
        join_lookup(df, group_means_df, BASELINE_GROUP)
        .withColumn("prediction", F.coalesce("group_mean", global_mean, F.lit(0.0)))
        .groupBy("split")
        .agg(*error_columns())
    )


def ridge_coefficients(listings: DataFrame, penalty: float = 0.01) -> DataFrame:
    """Fit a ridge regression of log price on standardized features; return coefficients and in-sample R2.

    The objective is the mean squared error plus `penalty` times the sum of the squared weights.
    """
    labelled_df = materialize(build_labelled_listings(listings))
    layout = PRICE_INPUTS.with_levels_of(labelled_df)
    scaler = Scaler.fit_values(labelled_df, layout.values() | {"label": F.col("label")})
    label_stats = scaler.statistics["label"]
    if not label_stats.rows:
        raise TrainingDataError("there are no rows to train on")
    intercept, weights, r2 = label_stats.mean, [0.0] * len(layout.names), 1.0
    if label_stats.std:
        features = dataclasses.replace(layout, scaler=scaler).array()
        # MLlib divides the penalty by the label's standard deviation.
        estimator = LinearRegression(
            solver="normal", standardization=False, regParam=penalty * label_stats.std
        )
        model = estimator.fit(
            labelled_df.select(array_to_vector(features).alias("features"), "label")
        )
        intercept, weights, r2 = (
            model.intercept,
            model.coefficients.toArray().tolist(),
            model.summary.r2,
        )
    terms = zip(["intercept", *layout.names], [intercept, *weights], strict=True)
    return create_small_df(
        listings.sparkSession,
        [(term, weight, r2) for term, weight in terms],
        "term string, coefficient double, r2 double",
    )


def cross_validate(
    listings: DataFrame,
    depths: Sequence[int] = (5, 10),
    leaf_sizes: Sequence[int] = (2, 20),
    num_folds: int = 3,
    settings: ForestSettings = PRICE_FOREST,
    parallelism: int = 6,
) -> DataFrame:
    """Grid search over depth and leaf size, returning per-fold R2 with the best combination flagged.

    Ties go to the simpler model. Fits run concurrently because each one leaves the cluster idle
    between tree levels.
    """
    spark = listings.sparkSession
    df = with_folds(
        materialize(build_labelled_listings(listings)), "listing_id", num_folds
    )
    if df.count() < num_folds:
        raise TrainingDataError(f"{num_folds} folds need at least {num_folds} rows")
    layout = PRICE_INPUTS.with_levels_of(df)
    fold_ids = range(1, num_folds + 1)

    def build_training_examples(fold: int) -> Examples:
        train_df = df.filter(F.col("fold") != fold)
        return Examples.of(
            train_df,
            layout.with_scaling_of(train_df),
            "listing_id",
            settings.pools_per_input,
        )

    def run_trial(trial: tuple[int, int, int]) -> Row:
        depth, leaf_size, fold = trial
        trial_settings = dataclasses.replace(
            settings, max_depth=depth, min_leaf_rows=leaf_size, groves=1
        )
        forest = Forest.fit(examples[fold - 1], trial_settings)
        return (
            forest.predict(df.filter(F.col("fold") == fold))
            .agg(*error_columns())
            .first()
        )

    examples = run_concurrently(spark, build_training_examples, fold_ids, num_folds)
    trials = list(product(sorted(depths, reverse=True), sorted(leaf_sizes), fold_ids))
    metrics = dict(
        zip(
            trials, run_concurrently(spark, run_trial, trials, parallelism), strict=True
        )
    )
    mean_r2 = {
        (depth, leaf_size): fmean(
            metrics[depth, leaf_size, fold].r2 for fold in fold_ids
        )
        for depth, leaf_size in product(depths, leaf_sizes)
    }
    best = max(mean_r2, key=lambda params: (mean_r2[params], -params[0], params[1]))
    return create_small_df(
        spark,
        [
            (
                depth,
                leaf_size,
                fold,
                row.row_count,
                row.r2,
                mean_r2[depth, leaf_size],
                (depth, leaf_size) == best,
            )
            for (depth, leaf_size, fold), row in sorted(metrics.items())
        ],
        "max_depth int, min_leaf_rows int, fold int, fold_rows long, r2 double, mean_r2 double, best boolean",
    )
