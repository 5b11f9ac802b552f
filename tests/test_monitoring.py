"""Tests for feature store, incoming batch and price model reports against hand-computed results."""

import math

import pytest

from ledgerloft.customers.screening import judge_purchases
from ledgerloft.models import price_baselines, price_insights
from ledgerloft.sources.schemas import DELIVERED_PURCHASES_SCHEMA, PRICE_REQUESTS_SCHEMA
from ledgerloft.store import monitoring, versions
from tests.compare import assert_same_rows
from tests.support import ts, create_df

MAY, JUNE, JULY = (ts(f"2023-0{month}-01") for month in (5, 6, 7))
VERSION_SCHEMA = "feature_id long, customer_id string, created_at timestamp_ntz"


@pytest.fixture(scope="module")
def store(spark):
    rows = [
        (1, "a", MAY, -1.0, "grocery"),
        (2, "b", MAY, 1.0, None),
        (4, "a", JUNE, 3.0, "travel"),
        (3, "a", JUNE, 1.0, "grocery"),
        (5, "b", JUNE, math.nan, None),
    ]
    return create_df(
        spark,
        f"{VERSION_SCHEMA}, avg_transaction_amount double, most_frequent_category string",
        rows,
    )


def test_audit_detects_duplicate_customers_missing_values_and_incorrect_scaling(store):
    expected = [
        (MAY, 2, 0, 0, -1.0, 1.0, 1.0, True),
        (JUNE, 3, 1, 1, 1.0, 3.0, 1.0, False),
    ]
    assert_same_rows(monitoring.audit_runs(store).drop("feature"), expected)


def test_drift_is_smoothed_psi_over_low_high_and_missing_bins(store):
    proportions = [
        (0.5 / 4.5, 1.5 / 3.5),
        (2.5 / 4.5, 1.5 / 3.5),
        (1.5 / 4.5, 0.5 / 3.5),
    ]
    psi = sum((june - may) * math.log(june / may) for june, may in proportions)
    assert_same_rows(
        monitoring.compute_run_drift(store, [0.0]).drop("feature"), [(JUNE, MAY, psi)]
    )


def test_versions_within_a_run_are_ordered_by_id(store):
    expected = [
        (1, "a", 1, MAY, JUNE, None, False),
        (3, "a", 2, JUNE, JUNE, 2.0, False),
        (4, "a", 3, JUNE, None, 2.0, True),
        (2, "b", 1, MAY, JUNE, None, False),
        (5, "b", 2, JUNE, None, None, False),
    ]
    assert_same_rows(versions.compute_validity_periods(store), expected)


def test_features_are_stale_only_when_a_newer_load_exists(spark, store):
    loads = [("a", MAY), ("a", JULY), ("b", JUNE), ("c", MAY), (None, JULY)]
    actual = monitoring.check_freshness(
        create_df(spark, "customer_id string, created_at timestamp_ntz", loads), store
    )
    expected = [
        ("a", JUNE, JULY, 1, "stale"),
        ("b", JUNE, JUNE, 0, "current"),
        ("c", None, MAY, 1, "missing"),
    ]
    assert_same_rows(actual, expected)


def test_correlations_use_pairwise_complete_latest_versions(spark):
    rows = [
        (1, "a", MAY, 9.0, -9.0, 0.0),
        (2, "a", JUNE, 1.0, 1.0, 0.1),
        (3, "b", MAY, 2.0, 3.0, 0.1),
    ]
    rows += [(4, "c", MAY, 3.0, 2.0, None), (5, "d", MAY, 4.0, math.inf, 0.1)]
    actual = monitoring.compute_correlations(
        create_df(spark, f"{VERSION_SCHEMA}, y double, x double, z double", rows)
    )
    assert_same_rows(
        actual, [("x", "y", 3, 0.5), ("x", "z", 2, None), ("y", "z", 3, None)]
    )


def test_purchase_is_unusual_only_beyond_threshold_with_sufficient_history(spark):
    history = [
        ("a", 8.0),
        ("a", 10.0),
        ("a", 12.0),
        ("new", 1.0),
        *[("fixed", 9.99)] * 3,
    ]
    expected = [("a", 14.0, "usual"), ("a", 5.9, "unusual"), ("a", None, "no_amount")]
    expected += [("fixed", 9.99, "usual"), ("fixed", 10.0, "unusual")]
    expected += [("new", 500.0, "short_history"), (None, 1.0, "short_history")]
    purchases = [
        (customer, None, amount, None, MAY) for customer, amount, _ in expected
    ]
    transactions = create_df(
        spark, "customer_id string, transaction_amount double", history
    )
    actual = judge_purchases(
        create_df(spark, DELIVERED_PURCHASES_SCHEMA, purchases),
        transactions,
        3,
        deviations=2,
    )
    assert_same_rows(
        actual.select("customer_id", "transaction_amount", "status"), expected
    )


def test_request_skew_compares_deduplicated_requests_with_training_range(spark):
    schema = "number_of_beds double, rating double, is_desert int, is_luxe int, property_type string"
    train_df = create_df(
        spark, schema, [(1.0, 4.0, 0, 0, "house"), (3.0, 5.0, 1, 0, "house")]
    )
    requests = [(1, 3, 4.0, None, None, True)] * 2
    requests += [(2, 5, 3.0, "yurt", False, None), (3, None, 4.0, "", None, None)]
    expected = [
        ("number_of_beds", 2.0, 1.0, 3.0, 2, 4.0, 1),
        ("rating", 4.5, 4.0, 5.0, 2, 3.5, 1),
        ("is_desert", 0.5, 0.0, 1.0, 2, 0.0, 0),
        ("is_luxe", 0.0, 0.0, 0.0, 2, 0.5, 1),
        ("PROPERTY_house", 1.0, 1.0, 1.0, 2, 0.5, 1),
    ]
    assert_same_rows(
        price_insights.request_skew(
            train_df, create_df(spark, PRICE_REQUESTS_SCHEMA, requests)
        ),
        expected,
    )


def test_baseline_predicts_group_means_with_global_mean_fallback(spark):
    labels = [
        ("train", 1, 1.0),
        ("train", 1, 3.0),
        ("train", 2, 5.0),
        ("test", 1, 2.0),
        ("test", 9, 4.0),
    ]
    schema = "split string, number_of_beds int, label double, is_desert int, is_luxe int, final_price double"
    df = create_df(spark, schema, [(*row, 0, 0, math.expm1(row[2])) for row in labels])
    expected = [
        ("train", 3, 2 / 3, 0.75, (math.exp(3) - math.exp(1)) / 3),
        ("test", 2, 0.5, 0.5, (math.exp(4) - math.exp(3)) / 2),
    ]
    assert_same_rows(price_baselines.group_mean_errors(df), expected)
