"""Tests for the physical plan properties that determine how the jobs scale."""

import re
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest

from ledgerloft.operators import slicing
from ledgerloft.plans import customers, listings, store, transactions
from ledgerloft.session import changed_settings
from ledgerloft.sources.folders import short_lived_steps
from ledgerloft.sources.tables import KeyedTable, Table
from ledgerloft.store.versions import filter_by_customers
from ledgerloft.streaming.answers import filter_unprocessed_requests
from tests.support import get_physical_plan

PER_CUSTOMER_QUERIES = [
    customers.customer_features_unscaled,
    transactions.transaction_gaps,
    transactions.transaction_rolling_stats,
    store.feature_version_history,
]

parametrize_queries = pytest.mark.parametrize(
    "query", PER_CUSTOMER_QUERIES, ids=lambda query: query.__name__
)


@parametrize_queries
def test_uses_single_shuffle_without_hot_keys(spark, odd_dir, query):
    plan = get_physical_plan(query(spark, odd_dir))
    assert (plan.count("Exchange"), plan.count("FileScan"), plan.count("Join")) == (
        1,
        1,
        0,
    )


@parametrize_queries
def test_hot_key_is_partitioned_by_slice_with_bounded_overlap(
    spark, odd_dir, as_if_large, query
):
    plan = get_physical_plan(query(spark, odd_dir))
    assert re.search(r"hashpartitioning\(customer_id#\d+, _slice#", plan)
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python", plan)


@parametrize_queries
def test_hot_key_requires_one_sample_scan_and_two_filtered_scans(
    spark, odd_dir, as_if_large, query
):
    with mock.patch.object(
        slicing, "materialize", wraps=slicing.materialize
    ) as materialize_spy:
        result = query(spark, odd_dir)
    with changed_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plans = [
            get_physical_plan(df)
            for df in (
                *(call.args[0] for call in materialize_spy.call_args_list),
                result,
            )
        ]
    [sample_scan], [hot_scan], [non_hot_scan] = (
        [line for line in plan.splitlines() if odd_dir in line] for plan in plans
    )
    assert "Sample" in plans[0] and "category" not in sample_scan
    assert re.search(r"PushedFilters: [^\]]*(EqualTo|In)\(customer_id", hot_scan)
    assert re.search(
        r"PushedFilters: [^\]]*Not\((EqualTo|In)\(customer_id", non_hot_scan
    )


def test_retrieval_cleans_up_temp_files_and_avoids_second_sort(spark, odd_dir):
    with short_lived_steps():
        retrieved = store.retrieve_customer_features(spark, odd_dir)
        files = retrieved.inputFiles()
        assert "rangepartitioning" not in get_physical_plan(retrieved)
    assert files and not any(Path(urlparse(file).path).exists() for file in files)


@pytest.mark.parametrize("batch_size", [5, 500])
def test_batch_with_unordered_ids_does_not_shuffle_stored_tables(
    spark, tmp_path, as_if_large, batch_size
):
    responses = Table(spark, f"{tmp_path}/answers")
    state = KeyedTable(spark, f"{tmp_path}/state", ["id"])
    for table in (responses, state, state):
        table.append(spark.range(0, 10_000, 2))
    batch = spark.range(batch_size).selectExpr("id * 7919 % 10000 AS id")
    for df in (
        filter_unprocessed_requests(batch, responses.read(), "id"),
        state.lookup(batch),
    ):
        pre_shuffle_plan = (
            get_physical_plan(df).partition("FileScan")[0].rpartition("Exchange")[2]
        )
        assert get_physical_plan(df).count("FileScan") == 1
        assert re.search("BroadcastHashJoin .* LeftSemi", pre_shuffle_plan)
        assert abs(df.count() - batch_size / 2) < 1


def test_files_are_split_once_without_python_udfs(spark, odd_dir):
    plan = get_physical_plan(listings.union_listing_files(spark, odd_dir))
    assert plan.count("array_remove") == 1
    assert "Python" not in plan


def test_training_set_prunes_description_columns_and_avoids_shuffle(spark, odd_dir):
    assert not re.search(
        "detail|Exchange",
        get_physical_plan(listings.listing_training_set(spark, odd_dir)),
    )


def test_customer_filter_is_pushed_down_to_scan(spark, odd_dir):
    filtered_df = filter_by_customers(store.read_store(spark, odd_dir), ["a", "b"])
    assert "PushedFilters: [In(customer_id" in get_physical_plan(filtered_df)
