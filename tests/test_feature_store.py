"""Tests for feature store publishing, retrieval and serving."""

import uuid

import pytest
from pyspark.sql import functions as F

from ledgerloft.customers.features import unscaled_features
from ledgerloft.customers.loading import transactions_table
from ledgerloft.errors import SchemaMismatchError
from ledgerloft.plans.store import copy_store, read_lookups, read_store
from ledgerloft.plans.transactions import read_delivery, read_transactions
from ledgerloft.sources import catalog
from ledgerloft.store import publishing, versions
from ledgerloft.store.feature_store import FeatureStore
from ledgerloft.store.serving import ServingTable
from tests.compare import assert_same_rows
from tests.support import ts, create_df, stopped_before, values

MONDAY = ts("2025-02-03")
TUESDAY = ts("2025-02-04")


@pytest.fixture
def store(spark, tmp_path):
    return FeatureStore(spark, str(tmp_path / "store"))


@pytest.fixture
def snapshot(spark):
    return create_df(
        spark,
        "customer_id string, grocery_count_amount long",
        [("a", 1), ("o'neil", 2), ("A", 3)],
    )


def test_publish_is_atomic_and_idempotent_and_casts_features_to_double(store, snapshot):
    store.publish(snapshot, MONDAY)
    with stopped_before(store.versions, "publish"):
        store.publish(snapshot, TUESDAY)
    assert store.read().count() == 3
    assert [store.publish(snapshot, TUESDAY).count for _ in range(2)] == [3, 0]
    assert len(set(values(store.read(), "feature_id"))) == store.read().count() == 6
    assert [dtype for _, dtype in store.read().dtypes] == [
        "bigint",
        "string",
        "double",
        "timestamp_ntz",
    ]


def test_new_columns_are_rejected_until_schema_is_evolved(store, snapshot):
    extended_df = snapshot.withColumn("travel_count_amount", F.lit(5))
    store.publish(snapshot, MONDAY)
    folders_before = store.folders()
    with pytest.raises(SchemaMismatchError, match="travel_count_amount"):
        store.publish(extended_df, TUESDAY)
    store.widen_for(extended_df)
    assert (store.folders(), store.categories()) == (
        folders_before,
        ["grocery", "travel"],
    )
    store.publish(extended_df, TUESDAY)
    assert values(store.retrieve(["a"]), "travel_count_amount") == [5.0, None]


def test_catalog_view_reflects_appends_and_schema_evolution(spark, snapshot):
    name = f"shop_{uuid.uuid4().hex}.features"
    store = FeatureStore(spark, name)
    extended_df = snapshot.withColumn("travel_count_amount", F.lit(5))
    store.publish(snapshot, MONDAY)
    store.widen_for(extended_df)
    with stopped_before(catalog, "register"):
        store.publish(extended_df, TUESDAY)
    assert values(spark.table(name), "travel_count_amount") == [None] * 3
    assert FeatureStore(spark, name).publish(extended_df, TUESDAY).count == 0
    assert spark.table(name).dtypes == store.read().dtypes
    assert_same_rows(spark.table(name), store.read())


def test_retrieve_matches_ids_exactly_and_defaults_to_all_customers(
    spark, store, snapshot
):
    store.publish(snapshot, TUESDAY)
    store.publish(snapshot, MONDAY)
    assert values(store.retrieve(["o'neil", "o'neil", "unknown"]), "created_at") == [
        TUESDAY,
        MONDAY,
    ]
    assert store.retrieve("o'neil").count() == 2
    assert (
        store.retrieve(create_df(spark, "customer_id string", [(None,)])).count() == 0
    )
    for empty_ids in (None, [], create_df(spark, "customer_id string", [])):
        assert store.retrieve(empty_ids).count() == 6


def test_retry_after_failure_before_publish_does_not_reload_batch(
    spark, small_dir, store, tmp_path
):
    batch_df = read_delivery(spark, small_dir)
    table = transactions_table(spark, str(tmp_path / "table"))
    with stopped_before(publishing, "unscaled_features"):
        publishing.load_and_publish(batch_df, table, store, MONDAY)
    result = publishing.load_and_publish(batch_df, table, store, MONDAY)
    customer_ids = set(values(batch_df, "customer_id")) - {None}
    assert (result.purchases, result.customers) == (0, len(customer_ids))
    assert {row.customer_id for row in result.preview.collect()} == set(
        sorted(customer_ids)[:5]
    )
    assert table.read().count() == batch_df.count()


def test_run_preview_includes_all_feature_versions_per_customer(
    spark, small_dir, store, tmp_path
):
    batch_df = read_delivery(spark, small_dir)
    table = transactions_table(spark, str(tmp_path / "table"))
    initial_write = store.replace(
        read_store(spark, small_dir).withColumn("customer_id", F.lit("regular"))
    )
    batch_df = batch_df.withColumn("customer_id", F.lit("regular"))
    result = publishing.load_and_publish(batch_df, table, store, MONDAY)
    assert result.preview.count() == initial_write.count + 1 > 100


def test_published_run_can_be_read_in_original_units(spark, odd_dir, store):
    history = read_transactions(spark, odd_dir)
    publishing.publish_history(history, store, MONDAY)
    assert (
        publishing.publish_history(
            history.filter("category = 'grocery'"), store, MONDAY
        )
        == 0
    )
    unscaled_df = store.read_run_in_units(MONDAY).drop("feature_id", "created_at")
    assert_same_rows(unscaled_df, unscaled_features(history).to(unscaled_df.schema))


def test_compaction_is_idempotent_and_preserves_point_in_time_results(spark, odd_dir):
    store = copy_store(spark, odd_dir)
    lookups = read_lookups(spark, odd_dir)

    def look_up_features():
        return versions.join_point_in_time(lookups, store.read()).drop(
            "feature_id", "created_at", "age_days"
        )

    features_before = look_up_features()
    count_before = store.read().count()
    assert store.compact().count == store.compact().count < count_before
    assert_same_rows(look_up_features(), features_before)


def test_serving_table_merge_is_order_independent_and_idempotent(
    spark, odd_dir, tmp_path
):
    features_df = read_store(spark, odd_dir)
    serving = ServingTable(spark, str(tmp_path))
    serving.merge(features_df.filter("feature_id >= 1000"))
    serving.merge(features_df.filter("feature_id < 1000"))
    assert serving.merge(features_df).count == 0
    assert_same_rows(serving.read(), versions.get_latest_versions(features_df))
