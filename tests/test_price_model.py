"""Tests for the price model: holdout accuracy on sample data and exact properties of small forests."""

import dataclasses
import math
from itertools import permutations
from unittest import mock

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from ledgerloft import workflows
from ledgerloft.errors import NothingSavedError, TrainingDataError
from ledgerloft.listings.loading import ListingStore
from ledgerloft.models import price, price_baselines, price_insights
from ledgerloft.models.forest import Examples, Forest, ForestSettings
from ledgerloft.plans import prices
from ledgerloft.plans.listings import read_listing_files, read_listings
from ledgerloft.sources.schemas import PRICE_REQUESTS_SCHEMA
from ledgerloft.sources.versions import VersionLog
from tests import plain_listings
from tests.compare import assert_same_rows, r_squared
from tests.support import create_df, get_physical_plan, stopped_before, values

SMALL_FOREST = ForestSettings(trees=5, max_depth=4, min_leaf_rows=2)
GROUP_COLUMNS = ["number_of_beds", "is_desert", "is_luxe"]
SEGMENT_COLUMNS = ["property_type", "is_desert", "is_luxe"]


@pytest.fixture(scope="module")
def model_location(tmp_path_factory):
    return str(tmp_path_factory.mktemp("price-model"))


@pytest.fixture(scope="module")
def training(spark, sample_dir, model_location):
    return price.train(read_listings(spark, sample_dir), model_location)


@pytest.fixture(scope="module")
def rows(training):
    return training.scored.drop("prediction", "predicted_price")


@pytest.fixture(scope="module")
def scored(training):
    return training.scored.toPandas()


@pytest.fixture
def run(spark, sample_dir, training):
    """Yield a query runner for the sample data that reuses the trained forest to avoid refitting it."""
    with mock.patch.object(price, "fit", return_value=training.forest):
        yield lambda query: query(spark, sample_dir)


def test_forest_holdout_r2_is_comparable_to_group_mean_baseline(training, scored):
    train = scored[scored.split == "train"]
    test = scored[scored.split == "test"]
    means = test.join(
        train.groupby(GROUP_COLUMNS).label.mean().rename("baseline"), on=GROUP_COLUMNS
    ).baseline
    assert len(test) == math.ceil(len(scored) / 5)
    assert (training.forest.trees, training.forest.training_rows) == (100, len(train))
    assert (
        training.metrics["test"].r2
        >= r_squared(test.label, means.fillna(train.label.mean())) - 0.05
    )
    assert scored.predicted_price.between(
        train.final_price.min(), train.final_price.max()
    ).all()


def test_training_is_deterministic_and_reports_correct_split_metrics(
    spark, sample_dir, training
):
    rerun_df = prices.train_price_model(spark, sample_dir)
    columns = ["listing_id", "split", "predicted_price"]
    assert_same_rows(rerun_df.select(columns), training.scored.select(columns))
    for _, split in rerun_df.toPandas().groupby("split"):
        r2 = r_squared(np.log1p(split.final_price), np.log1p(split.predicted_price))
        mae = (split.final_price - split.predicted_price).abs().mean()
        assert split.split_r2.to_numpy() == pytest.approx(r2)
        assert split.split_mae.to_numpy() == pytest.approx(mae)


def test_number_of_beds_has_highest_feature_importance(run):
    ranked = run(prices.price_feature_importance).collect()
    assert (ranked[0].feature, ranked[0].importance_rank) == ("number_of_beds", 1)
    assert ranked[0].importance >= 0.5
    assert sum(row.importance for row in ranked) == pytest.approx(1)
    assert [row.reported for row in ranked] == [
        row.importance >= 0.01 for row in ranked
    ]


def test_save_and_load_preserve_predictions(spark, odd_dir, training, model_location):
    requests = prices.read_requests(spark, odd_dir)
    predictions = training.forest.predict(price.request_inputs(requests).distinct())
    expected = [
        (
            row.request_id,
            row.prediction is not None,
            row.prediction and round(math.expm1(row.prediction), 2),
        )
        for row in predictions.collect()
    ]
    assert_same_rows(
        price.score_requests(model_location, requests).drop("property_type"), expected
    )


def test_optional_fields_use_defaults_but_beds_and_rating_are_required(spark, training):
    request_rows = [
        (1, 2, 4.5, "house", False, False),
        (2, 2, 4.5, None, None, None),
        (3, None, 4.5, "villa", True, True),
        (4, 2, math.nan, "", None, None),
        (5, -9, 48.0, "yurt", True, None),
    ]
    requests = create_df(spark, PRICE_REQUESTS_SCHEMA, request_rows)
    quotes = price.quote(training.forest, requests).orderBy("request_id").collect()
    required_only_df = price.quote(
        training.forest,
        create_df(spark, PRICE_REQUESTS_SCHEMA[:3], [request_rows[0][:3]]),
    )
    assert quotes[0][1:] == quotes[1][1:] == required_only_df.first()[1:]
    assert [row.scored for row in quotes] == [True, True, False, False, True]
    assert [row.predicted_price is not None for row in quotes] == [
        row.scored for row in quotes
    ]


def test_segment_errors_match_scored_rows(run, scored):
    expected = []
    for (property_type, is_desert, is_luxe), segment in scored.groupby(SEGMENT_COLUMNS):
        test = segment[segment.split == "test"]
        errors = test.predicted_price - test.final_price
        metrics = [
            errors.abs().mean(),
            errors.mean(),
            (test.prediction - test.label).mean(),
        ]
        stats = (len(segment), segment.final_price.mean(), len(test))
        expected.append(
            (
                property_type,
                int(is_desert),
                int(is_luxe),
                *stats,
                *(metrics if len(test) else [None] * 3),
            )
        )
    assert_same_rows(run(prices.price_errors_by_segment), expected)


def test_what_if_matches_rescoring_modified_rows(run, training, rows, scored):
    actual = {row[:2]: row for row in run(prices.price_what_if).collect()}
    luxe_predictions = training.forest.predict(rows.withColumn("is_luxe", F.lit(1)))
    means = {scenario: row.mean_predicted_price for scenario, row in actual.items()}
    means_by_beds = [means["number_of_beds", beds] for beds in range(1, 6)]
    assert [row.listings for row in actual.values()] == [len(scored)] * 12
    assert means["is_luxe", 1] == pytest.approx(
        np.expm1(values(luxe_predictions, "prediction")).mean()
    )
    assert means_by_beds == sorted(means_by_beds)
    assert means_by_beds[-1] >= 2 * means_by_beds[0]
    assert all(
        means[flag, 1] >= 1.1 * means[flag, 0] for flag in ("is_desert", "is_luxe")
    )


def test_underpriced_listings_have_lowest_price_ratios_per_property_type(run, scored):
    ratios = scored.assign(ratio=scored.final_price / scored.predicted_price.round(2))
    expected = [
        (property_type, rank, listing_id)
        for property_type, listings in ratios.sort_values(
            ["ratio", "listing_id"]
        ).groupby("property_type")
        for rank, listing_id in enumerate(listings.listing_id[:20], start=1)
    ]
    actual = run(prices.underpriced_listings)
    assert_same_rows(
        actual.select("property_type", "bargain_rank", "listing_id"), expected
    )


def test_contributions_match_brute_force_shapley_values(spark, training, rows):
    baseline = price_insights.typical_listing(rows)
    features = training.forest.layout.columns
    target = dict(
        zip(features, (5.0, 3.5, 1, baseline["is_luxe"], "villa"), strict=True)
    )
    paths = [
        [frozenset(order[:step]) for step in range(6)]
        for order in permutations(features)
    ]
    coalitions = list({coalition for path in paths for coalition in path})
    inputs = [
        [(target if name in coalition else baseline)[name] for name in features]
        for coalition in coalitions
    ]
    log_prices = values(
        training.forest.predict(create_df(spark, rows.select(features).schema, inputs)),
        "prediction",
    )
    price_by_coalition = dict(zip(coalitions, map(math.expm1, log_prices), strict=True))
    contributions = dict.fromkeys(features, 0.0)
    for path in paths:
        for before, after in zip(path, path[1:], strict=False):
            contributions[min(after - before)] += (
                price_by_coalition[after] - price_by_coalition[before]
            ) / len(paths)
    request_rows = [(1, 5, 3.5, "villa", True, bool(baseline["is_luxe"]))] * 2 + [
        (2, None, 4.0, None, None, None)
    ]
    assert_same_rows(
        price_insights.explain(
            training.forest,
            create_df(spark, PRICE_REQUESTS_SCHEMA, request_rows),
            baseline,
        ),
        [
            (
                1,
                True,
                price_by_coalition[frozenset()],
                *contributions.values(),
                round(price_by_coalition[frozenset(features)], 2),
            ),
            (2, False, *[None] * 7),
        ],
    )


def test_quotes_intervals_and_explanations_agree_and_are_close_to_similar_listings(
    spark, sample_dir, run, scored
):
    quotes = run(prices.score_price_requests)
    explanations = run(prices.explain_price_predictions)
    common_columns = ["request_id", "scored", "predicted_price"]
    assert_same_rows(explanations.select(common_columns), quotes.select(common_columns))
    assert_same_rows(
        run(prices.price_request_ranges).select(common_columns),
        quotes.select(common_columns),
    )
    contributions = explanations.where("scored").toPandas()
    assert (
        contributions.drop(columns=common_columns).sum(axis=1)
        - contributions.predicted_price
    ).abs().max() < 0.0051

    group_stats = (
        scored.groupby(["property_type", *GROUP_COLUMNS])
        .label.agg(["mean", "size"])
        .query("size >= 30")
    )
    inputs = (
        price.request_inputs(prices.read_requests(spark, sample_dir))
        .distinct()
        .toPandas()
    )
    matched = inputs.merge(contributions[common_columns]).join(
        group_stats, on=group_stats.index.names, how="inner"
    )
    assert (np.log1p(matched.predicted_price) - matched["mean"]).abs().median() < 0.2


def test_prediction_intervals_have_expected_coverage_on_unseen_listings(
    spark, small_dir, training, rows
):
    unseen = price.build_labelled_listings(read_listings(spark, small_dir)).selectExpr(
        "listing_id AS request_id",
        "number_of_beds AS beds",
        "rating",
        "property_type",
        "is_desert = 1 AS is_desert",
        "is_luxe = 1 AS is_luxe",
        "final_price",
    )
    actual = (
        price_insights.prediction_intervals(training.forest, rows, unseen)
        .join(unseen, "request_id")
        .toPandas()
    )
    assert actual.predicted_price.between(actual.low_price, actual.high_price).all()
    assert actual.final_price.between(
        actual.low_price, actual.high_price
    ).mean() == pytest.approx(0.8, abs=0.06)


def test_scaler_is_fitted_on_training_split_only(spark, odd_dir):
    matrix = prices.price_training_matrix(spark, odd_dir).toPandas()
    raw = np.stack(matrix.features)
    is_train = matrix.split == "train"
    assert (~is_train).sum() == math.ceil(len(matrix) / 5)
    assert (raw[:, 4:].sum(axis=1) == 1).all()
    expected = (raw - raw[is_train].mean(axis=0)) / raw[is_train].std(axis=0)
    assert np.stack(matrix.scaled_features) == pytest.approx(expected)


def test_linear_model_matches_closed_form_ridge_solution(spark, data_dir):
    matrix = prices.price_training_matrix(spark, data_dir).toPandas()
    raw = np.stack(matrix.features)
    label = matrix.label.to_numpy()
    z = (raw - raw.mean(axis=0)) / raw.std(axis=0)
    weights = np.linalg.solve(
        z.T @ z / len(z) + 0.01 * np.eye(z.shape[1]), z.T @ label / len(z)
    )
    actual = prices.price_linear_baseline(spark, data_dir).toPandas()
    assert list(actual.term[:2]) == ["intercept", "number_of_beds"]
    assert list(actual.coefficient) == pytest.approx([label.mean(), *weights], abs=1e-9)
    assert actual.r2.to_numpy() == pytest.approx(
        r_squared(label, label.mean() + z @ weights)
    )


def test_cross_validation_flags_hyperparameters_with_best_mean_r2(
    spark, sample_dir, scored
):
    cv_results = prices.tune_price_forest(spark, sample_dir).toPandas()
    by_params = cv_results.groupby(["max_depth", "min_leaf_rows"])
    assert list(by_params.fold_rows.sum()) == [len(scored)] * 4
    assert list(cv_results.mean_r2) == pytest.approx(
        list(by_params.r2.transform("mean"))
    )
    assert list(cv_results[cv_results.best].mean_r2) == [cv_results.mean_r2.max()] * 3
    group_means = scored.groupby(GROUP_COLUMNS).label.transform("mean")
    assert cv_results.mean_r2.max() == pytest.approx(
        r_squared(scored.label, group_means), abs=0.08
    )


def test_cross_validation_prefers_deeper_trees_to_stumps(spark, small_dir):
    listings = read_listings(spark, small_dir)
    cv_results = price_baselines.cross_validate(
        listings, depths=(1, 3), leaf_sizes=(20,), settings=SMALL_FOREST
    )
    assert values(cv_results.where("best"), "max_depth") == [3, 3, 3]


def test_previous_and_retrained_models_meet_r2_threshold_on_new_batch(
    spark, sample_dir, training
):
    new, old = prices.retrain_price_model(spark, sample_dir).orderBy("model").collect()
    assert old.train_rows == training.forest.training_rows
    assert (
        old.test_rows
        == new.test_rows
        == math.ceil((new.train_rows + new.test_rows) / 5)
    )
    assert min(old.test_r2, new.test_r2) >= 0.35


def test_pooling_bounds_example_count_and_preserves_totals(rows, scored):
    constant_features_df = rows.withColumns(
        dict.fromkeys(price.PRICE_INPUTS.numeric, F.lit(1.0))
    )
    examples = Examples.of(
        constant_features_df, price.PRICE_INPUTS, "listing_id", pools_per_input=16
    )
    (label_sum,) = examples.rows.agg(F.sum(F.col("weight") * F.col("label"))).first()
    assert examples.count <= 16 * scored.property_type.nunique()
    assert (examples.row_count, label_sum) == (
        len(scored),
        pytest.approx(scored.label.sum()),
    )


def test_pooling_preserves_r2_and_feature_importances(training, rows):
    unpooled_forest = price.fit(
        rows, dataclasses.replace(price.PRICE_FOREST, pools_per_input=None)
    )
    r2 = price.evaluate(unpooled_forest, rows).metrics["test"].r2
    assert r2 == pytest.approx(training.metrics["test"].r2, abs=0.01)
    assert dict(unpooled_forest.importances()) == pytest.approx(
        dict(training.forest.importances()), abs=0.03
    )


def test_training_task_count_scales_with_example_count(rows):
    examples = Examples.of(rows, price.PRICE_INPUTS, "listing_id", pools_per_input=None)
    assert examples.count == examples.row_count == rows.count()
    task_counts = [
        dataclasses.replace(examples, count=10**power).tasks for power in range(4, 11)
    ]
    assert all(
        current >= 2.5 * previous
        for previous, current in zip(task_counts, task_counts[1:], strict=False)
    )


def test_prediction_averages_all_trees_and_evaluates_each_once(rows):
    forest = price.fit(rows, SMALL_FOREST)
    scored = forest.predict(rows)
    features, prediction = scored.select(forest.layout.array(), "prediction").first()
    tree_predictions = [
        tree.predict(Vectors.dense(features))
        for subforest in forest.groves
        for tree in subforest.trees
    ]
    assert len(set(tree_predictions)) == SMALL_FOREST.trees
    assert prediction == pytest.approx(np.mean(tree_predictions))
    assert get_physical_plan(scored).count("UDF(") == len(forest.groves) + 1


def test_model_is_independent_of_row_order(spark, odd_dir, tmp_path):
    listings = read_listings(spark, odd_dir)
    first_run = price.train(listings, str(tmp_path), SMALL_FOREST)
    assert_same_rows(
        price.train(listings.repartition(5), str(tmp_path), SMALL_FOREST).scored,
        first_run.scored,
    )


def test_constant_price_is_fitted_exactly_without_splits(spark, odd_dir, tmp_path):
    listings = read_listings(spark, odd_dir).withColumn("desert_price", F.lit(99.99))
    training = price.train(listings, str(tmp_path), SMALL_FOREST)
    assert [split.r2 for split in training.metrics.values()] == [1.0, 1.0]
    assert {importance for _, importance in training.forest.importances()} == {0.0}
    assert set(values(price_baselines.ridge_coefficients(listings), "r2")) == {1.0}


def test_empty_training_data_and_missing_model_raise_errors(spark, odd_dir, tmp_path):
    with pytest.raises(TrainingDataError):
        price.train(read_listings(spark, odd_dir).where("false"), str(tmp_path))
    with pytest.raises(NothingSavedError, match="no model is saved"):
        price.score_requests(str(tmp_path), prices.read_requests(spark, odd_dir))


def test_interrupted_save_leaves_previous_model_intact(spark, rows, tmp_path):
    old, new = (
        price.fit(df, SMALL_FOREST)
        for df in (rows, rows.where("property_type = 'villa'"))
    )
    old.save(spark, str(tmp_path))
    with stopped_before(VersionLog, "publish"):
        new.save(spark, str(tmp_path))
    assert (
        Forest.load(spark, str(tmp_path)).layout.to_record() == old.layout.to_record()
    )
    new.save(spark, str(tmp_path))
    loaded = Forest.load(spark, str(tmp_path))
    assert (loaded.layout.levels, loaded.groves[0].numFeatures, loaded.trees) == (
        ["villa"],
        5,
        5,
    )


def test_pricing_pipeline_returns_every_request_and_meets_r2_threshold(
    spark, sample_dir
):
    quotes = prices.listing_files_to_prices(spark, sample_dir).toPandas()
    request_ids = set(values(prices.read_requests(spark, sample_dir), "request_id"))
    assert sorted(quotes.request_id) == sorted(request_ids)
    assert (quotes.scored == quotes.predicted_price.notna()).all()
    assert quotes.test_r2.min() >= 0.35


def test_pricing_pipeline_skips_completed_stages_on_retry(spark, small_dir, tmp_path):
    files = read_listing_files(spark, small_dir)
    requests = prices.read_requests(spark, small_dir)

    def run_pipeline():
        return workflows.run_pricing_pipeline(
            files, requests, str(tmp_path), "monday", SMALL_FOREST
        )

    with stopped_before(price, "fit"):
        run_pipeline()
    with mock.patch.object(
        ListingStore, "replace_from_files", side_effect=AssertionError
    ):
        with stopped_before(price, "quote"):
            run_pipeline()
        with mock.patch.object(price, "fit", side_effect=AssertionError):
            result = run_pipeline()
    assert result.loaded_rows == len(
        plain_listings.split_loaded_and_rejected(small_dir)[0]
    )
    assert result.test_rows == math.ceil(result.usable_rows / 5)
    assert_same_rows(result.prices, price.score_requests(f"{tmp_path}/model", requests))
