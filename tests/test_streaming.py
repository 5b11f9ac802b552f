"""Test that streaming jobs match their batch equivalents after a crash and restart."""

from contextlib import contextmanager
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ledgerloft.customers import features, profiles, reports
from ledgerloft.customers.history import finite_amount
from ledgerloft.customers.loading import transactions_table
from ledgerloft.listings.cleaning import LISTING_COLUMNS
from ledgerloft.listings.loading import ListingStore
from ledgerloft.models import price
from ledgerloft.models.forest import ForestSettings
from ledgerloft.plans.listings import read_listings
from ledgerloft.plans.prices import read_requests
from ledgerloft.plans.store import read_lookups, read_store
from ledgerloft.plans.transactions import read_delivery, read_transactions
from ledgerloft.sources import schemas
from ledgerloft.sources.tables import KeyedTable, Table
from ledgerloft.store.serving import lookup_features
from ledgerloft.store.versions import get_latest_versions
from ledgerloft.streaming import answers, listings, purchases
from ledgerloft.streaming.runner import (
    Schedule,
    read_csv_file_stream,
    read_parquet_stream,
)
from tests import plain_listings
from tests.compare import assert_same_rows
from tests.support import Stop, values


@pytest.fixture
def arriving(spark, tmp_path):
    """Return a factory that converts a DataFrame into a stream of three micro-batches."""

    def create_stream(df, schema):
        df.repartition(3).write.parquet(str(tmp_path / "inbox"))
        return read_parquet_stream(
            spark, str(tmp_path / "inbox"), schema, files_per_batch=1
        )

    return create_stream


@pytest.fixture
def schedule(tmp_path):
    return Schedule(str(tmp_path / "progress"))


@pytest.fixture
def location(tmp_path):
    return str(tmp_path / "table")


@contextmanager
def crash_after_second_write(table):
    original_append, write_results = table.append, []

    def append_or_crash(*args):
        write_results.append(original_append(*args))
        if len(write_results) == 2:
            raise Stop
        return write_results[-1]

    with mock.patch.object(table, "append", append_or_crash):
        yield


def crash_and_resume(table, start_query, *args):
    """Crash after writing a batch to `table` but before Spark commits it, then restart to replay it."""
    with crash_after_second_write(table), pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        start_query(*args).awaitTermination()
    start_query(*args).awaitTermination()


def test_purchases_are_appended_once_per_checkpoint(
    spark, odd_dir, arriving, schedule, location
):
    purchases_df = read_delivery(spark, odd_dir)
    table = transactions_table(spark, location)
    stream_df = arriving(purchases_df, schemas.PURCHASES_SCHEMA)
    crash_and_resume(table, purchases.append_transactions, stream_df, table, schedule)
    expected_df = purchases_df.drop("delivered_at").replace(float("nan"), None)
    assert_same_rows(
        table.read().dropna(subset="created_at").select(expected_df.columns),
        expected_df,
    )
    purchases.append_transactions(
        stream_df, table, Schedule(f"{location}-again")
    ).awaitTermination()
    assert len(set(values(table.read(), "transaction_id"))) == 2 * purchases_df.count()


def test_profiles_match_batch_result(spark, odd_dir, arriving, schedule, location):
    transactions_df = read_transactions(spark, odd_dir)
    store = profiles.ProfileStore(spark, location)
    stream_df = arriving(transactions_df, schemas.TRANSACTIONS_SCHEMA)
    crash_and_resume(
        store.tallies, purchases.maintain_profiles, stream_df, store, schedule
    )
    assert_same_rows(store.profiles.read(), profiles.spend_profiles(transactions_df))


def test_rolling_features_match_batch_result(
    spark, odd_dir, arriving, schedule, location
):
    transactions_df = read_transactions(spark, odd_dir)
    table = KeyedTable(spark, location, ["customer_id"])
    stream_df = arriving(transactions_df, schemas.TRANSACTIONS_SCHEMA)
    crash_and_resume(
        table, purchases.maintain_rolling_features, stream_df, table, schedule
    )
    valid_df = transactions_df.filter(finite_amount().isNotNull()).dropna(
        subset="transaction_date"
    )
    assert_same_rows(
        table.read().drop("recent", "last_transaction_date"),
        features.latest_rolling_stats(valid_df),
    )
    assert max(map(len, values(table.read(), "recent"))) == 30


def test_daily_spend_matches_batch_result(spark, odd_dir, arriving, schedule, location):
    transactions_df = read_transactions(spark, odd_dir)
    table = KeyedTable(spark, location, purchases.DAILY_SPEND_KEYS)
    stream_df = arriving(transactions_df, schemas.TRANSACTIONS_SCHEMA)
    crash_and_resume(table, purchases.maintain_daily_spend, stream_df, table, schedule)
    assert_same_rows(table.read(), reports.daily_spend(transactions_df))


def test_csv_files_are_loaded_and_quarantined_exactly_once(
    spark, odd_dir, schedule, location, tmp_path
):
    (tmp_path / "inbox").mkdir()
    for file in pq.read_table(f"{odd_dir}/listing_files.parquet").to_pylist():
        (tmp_path / "inbox" / file["file_name"]).write_bytes(file["file_bytes"])
    stream_df = read_csv_file_stream(spark, str(tmp_path / "inbox"), files_per_batch=7)
    store = ListingStore(spark, location)
    crash_and_resume(store.quarantine, listings.load_files, stream_df, store, schedule)
    loaded, rejected = plain_listings.split_loaded_and_rejected(odd_dir)
    assert_same_rows(
        store.listings.read().select("record_no", *LISTING_COLUMNS),
        [row[1:] for row in loaded],
    )
    assert_same_rows(
        store.quarantine.read().select("record_no"), [row[1:] for row in rejected]
    )
    assert len(set(values(store.listings.read(), "listing_id"))) == len(loaded)


def test_feature_lookups_are_served_exactly_once(
    spark, odd_dir, arriving, schedule, location
):
    lookups_df = read_lookups(spark, odd_dir)
    store_df = read_store(spark, odd_dir)
    table = Table(spark, location)
    stream_df = arriving(lookups_df, schemas.FEATURE_LOOKUPS_SCHEMA)
    crash_and_resume(
        table, answers.serve_features, stream_df, store_df, table, schedule
    )
    assert_same_rows(
        table.read(),
        lookup_features(lookups_df.distinct(), get_latest_versions(store_df)),
    )


def test_price_requests_are_scored_exactly_once(
    spark, odd_dir, arriving, schedule, location
):
    requests_df = read_requests(spark, odd_dir)
    table = Table(spark, location)
    model_path = f"{location}-model"
    price.train(
        read_listings(spark, odd_dir), model_path, ForestSettings(trees=5, max_depth=4)
    )
    stream_df = arriving(requests_df, schemas.PRICE_REQUESTS_SCHEMA)
    crash_and_resume(
        table, answers.price_requests, stream_df, model_path, table, schedule
    )
    assert_same_rows(table.read(), price.score_requests(model_path, requests_df))
