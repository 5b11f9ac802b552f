"""Tests for customer features against hand-computed values, and approximations against exact results."""

import math
from bisect import bisect_left, bisect_right
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from ledgerloft.customers import categories, features, profiles
from ledgerloft.plans import customers, transactions
from ledgerloft.plans.transactions_sql import AMOUNT
from ledgerloft.sources.schemas import TRANSACTIONS_SCHEMA
from ledgerloft.sources.tables import BatchId, SnapshotTable
from tests.compare import assert_same_rows, connect_duckdb
from tests.support import ts, create_df, stopped_before


def history(spark, purchases):
    rows = [(i, *purchase, ts("2024-02-15")) for i, purchase in enumerate(purchases)]
    return create_df(spark, TRANSACTIONS_SCHEMA, rows)


def create_single_customer_history(spark, amounts):
    times = [ts("2023-01-01") + timedelta(days=10 * i) for i in range(len(amounts))]
    return history(
        spark,
        [
            ("A", time, amount, None)
            for time, amount in zip(times, amounts, strict=True)
        ],
    )


@pytest.fixture(scope="module")
def two_customers(spark):
    return history(
        spark,
        [
            ("A", ts("2024-01-05 09:00"), 10.0, "grocery"),
            ("A", ts("2024-01-06 17:59"), 20.0, "clothing"),
            ("A", ts("2024-01-08 08:00"), 30.0, "grocery"),
            ("A", ts("2024-01-08 18:00"), 40.0, "clothing"),
            ("B", ts("2024-01-07 12:00"), 50.0, "grocery"),
            (None, ts("2024-01-07 12:00"), 60.0, "grocery"),
        ],
    )


def test_unscaled_features_match_hand_computed_values(two_customers):
    std = math.sqrt(500 / 3)
    profile = {
        "A": (25, std, 10, 40, 4, 100, "clothing", 2, 3, 4, 0.25, 0.5),
        "B": (50, 0, 50, 50, 1, 50, "grocery", 1, 0, 1, 1, 1),
    }
    pivot = {"A": (2, 2, 30, 20, 60, 40), "B": (0, 1, 0, 50, 0, 50)}
    rolling_and_gap = {"A": (25, std, 40, 2 / 3), "B": (50, 0, 50, 0)}
    assert_same_rows(
        features.unscaled_features(two_customers, ["clothing", "grocery"], sizes=[7]),
        [
            (customer, *profile[customer], *pivot[customer], *rolling_and_gap[customer])
            for customer in "AB"
        ],
    )


def test_scaled_features_are_currency_invariant(two_customers):
    scaled_df = features.scaled_features(two_customers)
    converted_df = two_customers.withColumn(
        "transaction_amount", F.col("transaction_amount") * 1e-15
    )
    actual = scaled_df.select(
        "customer_id", "avg_transaction_amount", "electronics_sum_amount"
    )
    assert_same_rows(actual, [("A", -1.0, 0.0), ("B", 1.0, 0.0)])
    assert_same_rows(features.scaled_features(converted_df), scaled_df)


@pytest.mark.parametrize(
    ("amounts", "expected"),
    [
        (range(1, 32), (28.0, math.sqrt(14 / 3), 31.0)),
        ([1, 2, 6, *[None] * 20], (6.0, math.sqrt(8), 6.0)),
        ([1, *[None] * 5, 3, *[None] * 6, 9], (9.0, math.sqrt(2), 9.0)),
        ([1, *[None] * 6, 3], (3.0, None, 3.0)),
        ([None, math.nan], (None, None, None)),
    ],
)
def test_latest_rolling_stats_use_row_frames_and_skip_null_results(
    spark, amounts, expected
):
    assert_same_rows(
        features.latest_rolling_stats(
            create_single_customer_history(spark, amounts), [7]
        ),
        [("A", *expected)],
    )


def test_profile_updates_are_idempotent_after_failure_and_retry(
    spark, two_customers, tmp_path
):
    store = profiles.ProfileStore(spark, str(tmp_path))
    batch_df = history(
        spark, [("B", ts("2023-12-01"), 5.0, "travel"), ("C", None, None, None)]
    )
    store.add(two_customers, BatchId("history"))
    with stopped_before(store.profiles, "upsert"):
        store.add(batch_df, BatchId("delivery"))
    store.add(batch_df, BatchId("delivery"))
    store.add(batch_df, BatchId("delivery"))
    assert store.profiles.versions.current() == store.tallies.versions.current() == 2
    assert_same_rows(
        store.profiles.read(), profiles.spend_profiles(two_customers.union(batch_df))
    )


def test_rerunning_a_cutoff_replaces_only_its_snapshot(spark, two_customers, tmp_path):
    snapshots = SnapshotTable(spark, str(tmp_path), "as_of")
    february, march, april = (date(2024, month, 1) for month in (2, 3, 4))
    profiles.backfill_profiles(two_customers, [february, march, april], snapshots)
    profiles.backfill_profiles(
        two_customers.where("customer_id = 'B'"), [march], snapshots
    )
    actual = snapshots.read().select("as_of", "customer_id")
    assert_same_rows(actual, [(march, "B"), (april, "A"), (april, "B")])


@pytest.mark.parametrize(
    ("customer_count", "months"), [(1_000, 3), (4_000, 3), (1_000, 12)]
)
def test_backfill_partition_size_is_bounded_as_input_grows(
    spark, monkeypatch, customer_count, months
):
    monkeypatch.setattr(profiles, "TALLIES_PER_TASK", 1_000, raising=False)
    purchases = history(
        spark, [("A", ts("2024-01-05"), 10.0, name) for name in ("grocery", "clothing")]
    )
    customers_df = spark.range(customer_count).selectExpr("string(id) AS customer_id")
    cutoffs = [date(2025, month + 1, 1) for month in range(months)]
    profiles_df = profiles.profiles_as_of(
        customers_df.crossJoin(purchases.drop("customer_id")), cutoffs
    )
    pdf = profiles_df.select(
        F.spark_partition_id().alias("task"), "category_diversity"
    ).toPandas()
    partition_sizes = pdf.groupby("task").category_diversity.sum()
    assert partition_sizes.sum() == 2 * customer_count * months
    assert partition_sizes.max() <= 2_000


def expected_category_aggregates(data_dir):
    return connect_duckdb(data_dir).sql(
        f"""SELECT customer_id, category, count({AMOUNT}), avg({AMOUNT}), sum({AMOUNT})
            FROM customer_transactions WHERE customer_id IS NOT NULL AND category IS NOT NULL
            GROUP BY ALL HAVING count({AMOUNT}) > 0"""
    )


def unpivot_categories(wide_df, category_names):
    prefixes = {
        name: categories.category_column_prefix(name) for name in category_names
    }
    return [
        (
            row.customer_id,
            name,
            *[row[f"{prefix}_{agg}_amount"] for agg in ("count", "mean", "sum")],
        )
        for row in wide_df.collect()
        for name, prefix in prefixes.items()
        if row[f"{prefix}_count_amount"]
    ]


def test_pivot_creates_columns_for_each_discovered_category(spark, odd_dir):
    expected = expected_category_aggregates(odd_dir).fetchall()
    wide_df = customers.pivot_discovered_categories(spark, odd_dir)
    assert_same_rows(
        unpivot_categories(wide_df, {row[1] for row in expected}), expected
    )


def test_pivot_handles_high_cardinality_categories(spark):
    names = [f"kind{i}" for i in range(247)] + [
        "it's",
        "back\\slash",
        "${spark.master}",
    ]
    purchases = [(f"C{i % 3}", None, float(i), name) for i, name in enumerate(names)]
    pivot = categories.pivot_all_categories(history(spark, purchases * 2))
    assert len(pivot.wide.columns) == 2 + 750
    expected = [
        (customer, name, 2, amount, 2 * amount)
        for customer, _, amount, name in purchases
    ]
    assert_same_rows(unpivot_categories(pivot.wide, names), expected)


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    sql = """SELECT category, list_sort(list(transaction_amount)) FROM customer_transactions
             WHERE category IS NOT NULL AND isfinite(transaction_amount) GROUP BY ALL"""
    amounts = dict(connect_duckdb(data_dir).sql(sql).fetchall())
    actual = transactions.approx_amount_quantiles(spark, data_dir).collect()
    assert len(actual) == 5 * len(amounts)
    for category, percentile, count, amount in actual:
        min_rank = bisect_left(amounts[category], amount) + 1
        max_rank = bisect_right(amounts[category], amount)
        tolerance = 0.001 * count + 1
        assert count == len(amounts[category])
        assert min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_approx_active_customers_are_within_five_percent(spark, data_dir):
    sql = """SELECT ['month_category', 'month', 'category', 'all'][grouping(m, category) + 1],
                    coalesce(m, 'all'), coalesce(category, 'all'), count(*), count(DISTINCT customer_id)
             FROM (SELECT *, strftime(transaction_date, '%Y-%m') AS m FROM customer_transactions)
             WHERE customer_id IS NOT NULL AND m IS NOT NULL AND category IS NOT NULL
             GROUP BY CUBE (m, category)"""
    expected = sorted(connect_duckdb(data_dir).sql(sql).fetchall())
    actual = sorted(transactions.approx_active_customers(spark, data_dir).collect())
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert [row.customers for row in actual] == pytest.approx(
        [row[4] for row in expected], rel=0.05
    )


def test_approx_spend_percentiles_are_close_to_exact_ranks(spark, data_dir):
    actual = (
        transactions.approx_spend_percentiles(spark, data_dir)
        .orderBy("total_amount")
        .collect()
    )
    sql = f"""SELECT customer_id, coalesce(sum({AMOUNT}), 0) FROM customer_transactions
              WHERE customer_id IS NOT NULL GROUP BY ALL"""
    assert_same_rows(
        [row[:2] for row in actual], connect_duckdb(data_dir).sql(sql).fetchall()
    )
    totals = [row.total_amount for row in actual]
    percentiles = [row.spend_percentile for row in actual]
    assert percentiles == sorted(percentiles)
    assert percentiles == pytest.approx(
        [bisect_right(totals, x) / len(totals) for x in totals], abs=0.01
    )
