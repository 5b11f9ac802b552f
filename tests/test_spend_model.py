"""Tests for the spend model, spend forecast and customer segmentation, including holdout accuracy."""

import dataclasses
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloft.errors import NothingSavedError, SchemaMismatchError
from ledgerloft.models import segments, spend
from ledgerloft.models.forest import ForestSettings
from ledgerloft.plans import spend as spend_plans
from ledgerloft.plans.run_times import FORECAST_QUARTER
from ledgerloft.plans.store import read_store
from ledgerloft.plans.transactions import read_transactions
from ledgerloft.plans.transactions_sql import AMOUNT
from ledgerloft.store.versions import get_latest_versions
from tests.compare import assert_same_rows, connect_duckdb, r_squared
from tests.support import values

SMALL_FOREST = ForestSettings(trees=5, max_depth=4)


def compute_relative_mae(scored) -> float:
    """Return the holdout MAE divided by the MAE of a baseline that predicts the training mean."""
    train = scored[scored.split == "train"]
    test = scored[scored.split == "test"]
    assert len(test) == math.ceil(len(scored) / 5)
    assert scored.prediction.between(train.label.min(), train.label.max()).all()
    return (test.label - test.prediction).abs().mean() / (
        test.label - train.label.mean()
    ).abs().mean()


def test_model_predicts_holdout_spend_and_reports_correct_metrics(spark, sample_dir):
    scored = spend_plans.train_spend_model(spark, sample_dir).toPandas()
    test = scored[scored.split == "test"]
    assert compute_relative_mae(scored) < 0.5
    assert scored.test_mse.to_numpy() == pytest.approx(
        ((test.label - test.prediction) ** 2).mean()
    )
    assert scored.test_r2.to_numpy() == pytest.approx(
        r_squared(test.label, test.prediction)
    )
    assert scored.test_r2[0] >= 0.7


def test_recent_spend_has_highest_feature_importance(spark, sample_dir):
    top_features = spend_plans.spend_top_features(spark, sample_dir).collect()
    assert [row.importance_rank for row in top_features] == [1, 2, 3, 4, 5]
    assert top_features[0].feature == "rolling_7d_mean_amount"
    assert (
        0.6
        <= top_features[0].importance
        <= sum(row.importance for row in top_features)
        <= 1
    )


def test_spend_pipeline_outperforms_mean_baseline(spark, sample_dir):
    scored = spend_plans.transactions_to_spend_model(spark, sample_dir).toPandas()
    assert (scored.label.mean(), scored.label.std(ddof=0)) == pytest.approx((0, 1))
    assert compute_relative_mae(scored) <= 0.7


def test_forecast_outperforms_mean_baseline(spark, sample_dir):
    assert (
        compute_relative_mae(
            spend_plans.forecast_customer_spend(spark, sample_dir).toPandas()
        )
        <= 0.9
    )


def test_scoring_returns_one_row_per_customer_and_meets_r2_threshold(spark, sample_dir):
    scored = spend_plans.score_customer_spend(spark, sample_dir).toPandas()
    assert sorted(scored.customer_id) == sorted(
        set(values(read_store(spark, sample_dir), "customer_id"))
    )
    assert r_squared(scored.label, scored.prediction) >= 0.75


def test_loaded_model_matches_trained_model_on_latest_versions(
    spark, odd_dir, tmp_path
):
    store = read_store(spark, odd_dir)
    with pytest.raises(NothingSavedError):
        spend.score_customers(str(tmp_path), store)
    training = spend.train(store, str(tmp_path), SMALL_FOREST)
    expected = get_latest_versions(training.scored).selectExpr(
        "customer_id", "feature_id", "label", "prediction", "label - prediction"
    )
    assert_same_rows(spend.score_customers(str(tmp_path), store), expected)


@pytest.mark.parametrize("pools", [None, 4])
def test_training_handles_very_large_labels(spark, small_dir, tmp_path, pools):
    label = F.when(F.col("feature_id") % 3 == 0, 1e17).otherwise(1.0)
    store = read_store(spark, small_dir).withColumn(spend.SPEND_LABEL, label)
    training = spend.train(
        store, str(tmp_path), dataclasses.replace(SMALL_FOREST, pools_per_input=pools)
    )
    assert training.forest.label_range == (1.0, 1e17)
    assert 1e16 < max(values(training.scored, "prediction")) <= 1e17


def test_high_cardinality_category_is_fully_one_hot_encoded(spark, tmp_path):
    row_id = F.col("id")
    columns = dict.fromkeys(["feature_id", "customer_id", "created_at"], row_id)
    columns |= dict.fromkeys(spend.SPEND_INPUTS.numeric, F.lit(0.0))
    columns["most_frequent_category"] = F.format_string(
        "kind %04d", F.least(row_id, F.lit(5099))
    )
    columns[spend.SPEND_LABEL] = (row_id >= 5099).cast("double")
    training = spend.train(
        spark.range(5300).withColumns(columns), str(tmp_path), ForestSettings(1, 1)
    )
    assert training.forest.importances()[0] == ("MOST_FREQUENT_CATEGORY_kind 5099", 1.0)
    (features,) = (
        training.scored.where("feature_id = 5050")
        .select(training.forest.layout.array())
        .first()
    )
    assert (len(features), np.flatnonzero(features).tolist(), training.test_r2) == (
        5106,
        [5056],
        1.0,
    )


def test_missing_required_column_raises_schema_mismatch(spark, odd_dir, tmp_path):
    with pytest.raises(SchemaMismatchError, match="rolling_7d_std_amount"):
        spend.train(
            read_store(spark, odd_dir).drop("rolling_7d_std_amount"), str(tmp_path)
        )


def test_all_versions_of_a_customer_are_in_the_same_split(spark, data_dir):
    split_df = spend_plans.customer_holdout_split(spark, data_dir)
    assignments = split_df.select("customer_id", "split").distinct()
    customer_ids = values(assignments, "customer_id")
    assert len(set(customer_ids)) == len(customer_ids)
    assert assignments.where("split = 'test'").count() == math.ceil(
        len(customer_ids) / 5
    )
    assert_same_rows(
        spend.split_by_customer(assignments.select("customer_id")), assignments
    )


def test_post_cutoff_data_does_not_leak_into_forecast_features(
    spark, odd_dir, tmp_path
):
    transactions = read_transactions(spark, odd_dir)
    is_history = "transaction_date < '2024-10-01' AND created_at < '2024-10-01'"
    amount = F.expr(f"if({is_history}, transaction_amount, -transaction_amount)")
    perturbed_df = transactions.withColumn("transaction_amount", amount)
    original_scored, perturbed_scored = (
        spend.forecast(df, *FORECAST_QUARTER, str(tmp_path), SMALL_FOREST).scored
        for df in (transactions, perturbed_df)
    )
    assert_same_rows(
        original_scored.drop("label", "prediction"),
        perturbed_scored.drop("label", "prediction"),
    )
    sql = f"""SELECT customer_id, count(*) FILTER ({is_history}) AS history_rows,
                     avg({AMOUNT}) FILTER (date_trunc('quarter', transaction_date) = '2024-10-01') AS label
              FROM customer_transactions WHERE customer_id IS NOT NULL
              GROUP BY ALL HAVING history_rows > 0 AND label IS NOT NULL"""
    expected = connect_duckdb(odd_dir).sql(sql).fetchall()
    assert_same_rows(
        original_scored.select("customer_id", "history_rows", "label"), expected
    )


def test_segments_are_compact_converged_and_deterministic(spark, sample_dir):
    store = read_store(spark, sample_dir)
    segmented = spend_plans.customer_segments(spark, sample_dir)
    actual = segmented.join(store.drop("customer_id"), "feature_id").toPandas()
    points = actual[list(segments.BEHAVIOUR_FEATURES)].fillna(0)
    centroids = points.groupby(actual.segment).mean().to_numpy()
    squared_distances = ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert set(actual.segment) == set(range(8))
    assert actual.squared_distance.to_numpy() == pytest.approx(
        squared_distances[actual.index, actual.segment]
    )
    assert np.mean(squared_distances.argmin(axis=1) == actual.segment) >= 0.99
    assert actual.squared_distance.mean() <= 0.6 * points.var(ddof=0).sum()
    assert_same_rows(segments.segment_customers(store.repartition(5)), segmented)
