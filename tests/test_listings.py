"""Tests for listing ingestion and price bounds. The malformed records are synthetic."""

import logging
import math
import re
import statistics
import uuid
from collections import defaultdict
from contextlib import suppress
from datetime import datetime
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from ledgerloft.errors import LedgerloftError
from ledgerloft.functions.dates import DateFormat
from ledgerloft.listings import loading
from ledgerloft.listings.training_set import training_set
from ledgerloft.plans import listings
from ledgerloft.sources.schemas import DELIVERED_FILES_SCHEMA
from ledgerloft.sources.tables import BatchId
from tests import plain_listings
from tests.compare import assert_same_rows
from tests.support import ts, create_df, stopped_before, values


@pytest.fixture
def store(spark, tmp_path):
    return loading.ListingStore(spark, str(tmp_path / "listings"))


def create_delivery_df(spark, *contents):
    files = [
        (file_id, f"{file_id}.csv", text.encode())
        for file_id, text in enumerate(contents)
    ]
    return create_df(spark, DELIVERED_FILES_SCHEMA, files)


def test_loaded_and_quarantined_records_match_reference_reader(spark, data_dir):
    expected, rejected = plain_listings.split_loaded_and_rejected(data_dir)
    loaded_df = listings.ingest_listings(spark, data_dir)
    assert_same_rows(loaded_df.drop("listing_id"), expected)
    assert len(set(values(loaded_df, "listing_id")) - {None}) == len(expected)
    quarantined_df = listings.quarantined_listing_records(spark, data_dir)
    assert_same_rows(quarantined_df.dropna().select("file_id", "record_no"), rejected)


def test_second_ingest_overwrites_catalog_table_data_and_schema(spark, tmp_path):
    name = f"rentals_{uuid.uuid4().hex}.listings"
    loading.ingest_files(
        create_delivery_df(spark, "Title,Old note\nfirst,x"),
        name,
        str(tmp_path / "it's here"),
    )
    files_df = create_delivery_df(
        spark,
        "Price(in dollar),Price(In dollar),title,a.b\n1,2,lower,dotted\nask,2\n1,2,3,4,5",
        "Title\nplain",
    )
    result = loading.ingest_files(files_df, name)
    table = spark.table(name)
    assert (result.loaded, result.quarantined, len(result.preview)) == (2, 2, 2)
    assert "Old note" not in table.columns
    assert_same_rows(
        table.select(
            "title",
            "regular_price",
            "desert_price",
            "`a.b`",
            table.colRegex("`title__.*`"),
        ),
        [(None, 1.0, 2.0, "dotted", "lower"), ("plain", None, None, None, None)],
    )
    assert_same_rows(
        spark.table(f"{name}_quarantine"),
        [
            (0, "0.csv", 2, "unreadable regular_price: ask", "ask,2"),
            (0, "0.csv", 3, "more fields than headers", "1,2,3,4,5"),
        ],
    )


def test_appended_files_evolve_catalog_table_schema(spark):
    name = f"rentals_{uuid.uuid4().hex}.arrivals"
    contents = [
        "Title,Note\na,1",
        "Title\nbad,0",
        "Title,note\nb,2",
        "Title,note,Note,It's `more`\nc,3,4,5",
    ]
    for i, text in enumerate(contents):
        loading.ListingStore(spark, name).append_files(
            create_delivery_df(spark, text), BatchId("files", i)
        )
    table = spark.table(name)
    assert_same_rows(
        table.select("title", "Note", table.colRegex("`note__.*`"), "`It's ``more```"),
        [("a", "1", None, None), ("b", None, "2", None), ("c", "4", "3", "5")],
    )


@pytest.mark.parametrize("order", [None, [0, 1], [1, 0]])
def test_each_unknown_header_in_wide_files_becomes_a_column(spark, store, order):
    headers = [f"note {i}" for i in range(250)]
    contents = [
        f"{','.join(cols)}\n{','.join(cols).upper()}"
        for cols in (headers[:210], headers[190:])
    ]
    if order is None:
        store.replace_from_files(create_delivery_df(spark, *contents))
    for i, file_index in enumerate(order or ()):
        store.append_files(
            create_delivery_df(spark, contents[file_index]), BatchId("files", i)
        )
    rows = store.listings.read().collect()
    assert all(
        {row[header] for row in rows} - {None} == {header.upper()} for header in headers
    )


def test_replace_writes_listings_once_and_logs_unused_folder(spark, store, caplog):
    files_df = create_delivery_df(spark, "Title\ngood\nbad,record")
    store.replace_from_files(files_df)
    parquet = DataFrameWriter.parquet
    with mock.patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=parquet
    ) as write_spy:
        with caplog.at_level(logging.INFO, "ledgerloft"):
            store.replace_from_files(files_df)
    written_locations = [
        call.args[1].partition("/data/")[0] for call in write_spy.call_args_list
    ]
    assert written_locations == [store.listings.location, store.quarantine.location]
    (unused_folder,) = store.listings.unused_folders()
    assert unused_folder in caplog.text


def test_custom_date_formats_match_reference_parser(spark, data_dir):
    def parse_expected_date(text):
        date_range = re.fullmatch(
            "([A-Z][a-z]{2}) ([0-9]{1,2}) - [0-9]{1,2}", text or ""
        )
        text = (
            f"{date_range[1]} {int(date_range[2]):02} in 2024"
            if date_range
            else text or ""
        )
        formats = [
            "%Y-%m-%d",
            "%Y-%m-%d %H:%M:%S",
            "%m/%d/%Y",
            "%d/%m/%Y",
            "%Y-%m-%dT%H:%M:%S",
            "%b %d in %Y",
        ]
        for format_no, fmt in enumerate(formats, start=1):
            with suppress(ValueError):
                if (parsed := datetime.strptime(text, fmt)).strftime(fmt) == text:
                    return format_no, parsed
        return None, ts("1900-01-01")

    rows = listings.ingest_with_date_formats(spark, data_dir).collect()
    assert len(rows) == len(plain_listings.split_loaded_and_rejected(data_dir)[0])
    assert [row[3:] for row in rows] == [
        parse_expected_date(row.date_text) for row in rows
    ]


def test_uses_first_matching_date_format_and_logs_match_counts(spark, tmp_path, caplog):
    formats = [
        DateFormat("d.M.yyyy"),
        DateFormat("M.d.yyyy"),
        DateFormat("yyyy-MM-ddTHH:mm:ss"),
    ]
    store = loading.ListingStore(spark, str(tmp_path / "listings"), formats)
    raw_dates = [
        "3.4.2024",
        "4.13.2024",
        "2024-03-10T02:30:00",
        "2024-06-11",
        "3x4x2024",
        "2024-06-11T08:30:60",
    ]
    with caplog.at_level(logging.INFO, "ledgerloft"):
        store.replace_from_files(
            create_delivery_df(spark, "\n".join(["Date", *raw_dates]))
        )
    expected = ["2024-04-03", "2024-04-13", "2024-03-10 02:30", *["1900-01-01"] * 3]
    assert values(store.listings.read().orderBy("record_no"), "listing_date") == list(
        map(ts, expected)
    )
    assert "M.d.yyyy: 1" in caplog.text and "left at the default: 3" in caplog.text
    with pytest.raises(LedgerloftError, match="lacks a year"):
        DateFormat("MMM d")


def test_failed_reload_preserves_existing_table_and_retry_succeeds(
    spark, odd_dir, store
):
    existing_df = listings.read_listings(spark, odd_dir)
    feeds = listings.read_feeds(spark, odd_dir)
    store.listings.replace(existing_df)
    with stopped_before(store.listings.versions, "publish"):
        store.replace_from_feeds(feeds)
    assert_same_rows(store.listings.read(), existing_df)
    result = store.replace_from_feeds(feeds)
    assert store.listings.read().count() == result.loaded
    assert result.loaded + result.quarantined == sum(
        feed.count() for feed in feeds.values()
    )
    violations_df = listings.validate_listing_values(spark, odd_dir).filter(
        "effect = 'rejected'"
    )
    keys = ["feed", "row_no"]
    assert_same_rows(
        store.quarantine.read().select(keys), violations_df.select(keys).distinct()
    )


def test_sigma_clipping_matches_reference_implementation(spark, data_dir):
    prices = defaultdict(list)
    for row in training_set(
        listings.read_listings(spark, data_dir), bounds=(0, math.inf)
    ).collect():
        prices[row.property_type].append(row.final_price)
    expected = []
    for group, inliers in prices.items():
        for iteration in range(len(inliers)):
            log_prices = [math.log1p(price) for price in inliers]
            mean, threshold = statistics.fmean(log_prices), 3 * statistics.pstdev(
                log_prices
            )
            inliers = [
                price for price in inliers if abs(math.log1p(price) - mean) <= threshold
            ]
            if len(inliers) == len(log_prices):
                expected.append(
                    (
                        group,
                        len(prices[group]),
                        len(inliers),
                        iteration,
                        min(inliers),
                        max(inliers),
                    )
                )
                break
    assert_same_rows(listings.clip_price_outliers(spark, data_dir), expected)
