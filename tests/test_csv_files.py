"""Tests for whole-file and split CSV reads. The malformed inputs are synthetic."""

import random
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerloft.listings.cleaning import STANDARD_COLUMNS
from ledgerloft.plans import listings
from ledgerloft.session import changed_settings
from ledgerloft.sources import csv_files
from ledgerloft.sources.csv_files import describe_files, read_files, read_records
from ledgerloft.sources.schemas import DELIVERED_FILES_SCHEMA
from tests import plain_listings
from tests.compare import assert_same_rows
from tests.support import create_df, get_physical_plan, values

STRAY_QUOTES_CSV = b'A,B\n5" nail,1\nlone\rreturn,2\n"never closed,3\nfine,4'


def parse_csv_records(spark, content: bytes):
    return read_records(
        create_df(spark, DELIVERED_FILES_SCHEMA, [(1, "a.csv", content)]),
        {"A": "a", "B": "b"},
    )


def test_records_match_reference_reader(spark, data_dir):
    assert_same_rows(
        listings.union_listing_files(spark, data_dir),
        plain_listings.read_raw_rows(data_dir),
    )


def test_inventory_matches_reference_reader(spark, data_dir):
    expected = [
        (
            file_id,
            encoding,
            headers,
            [STANDARD_COLUMNS.get(header, header) for header in headers],
            sum(header not in STANDARD_COLUMNS for header in headers),
            len(records),
            sum(len(record) < len(headers) for record in records),
            sum(len(record) > len(headers) for record in records),
        )
        for file_id, encoding, headers, records in plain_listings.read_files(data_dir)
    ]
    assert_same_rows(listings.listing_file_inventory(spark, data_dir), expected)


def test_million_character_field_is_not_truncated(spark):
    text = 'x"\n,' * 250_000
    content = 'A,B\n"' + text.replace('"', '""') + '",end\n'
    assert [
        (row.a, row.b) for row in parse_csv_records(spark, content.encode()).collect()
    ] == [(text, "end")]


def test_stray_quotes_do_not_corrupt_other_records(spark):
    records = parse_csv_records(spark, STRAY_QUOTES_CSV)
    expected = [
        ('5" nail', "1"),
        ("lone\rreturn", "2"),
        ('"never closed', "3"),
        ("fine", "4"),
    ]
    assert_same_rows(records.select("a", "b"), expected)


def test_preserves_unknown_headers_including_duplicates(spark):
    records = parse_csv_records(spark, b"x,A,x,a\n1,2,3,NA")
    assert values(records, "other_fields") == [{"x": "1", "x_3": "3", "a": None}]


def test_oversized_file_records_are_repartitioned(spark, odd_dir, tmp_path):
    (tmp_path / "long.csv").write_bytes(b"A\n" + b"text\n" * 500)
    files_df = listings.read_listing_files(spark, odd_dir).withColumn(
        "byte_count", F.length("file_bytes")
    )
    with mock.patch.object(csv_files, "MIN_SHARE_BYTES", 10):
        oversized_df = read_records(read_files(spark, str(tmp_path)), {"A": "a"})
        records = read_records(files_df, STANDARD_COLUMNS).drop(
            "file_name", "other_fields", "record_text"
        )
    assert oversized_df.select(F.spark_partition_id()).distinct().count() > 1
    assert_same_rows(records, plain_listings.read_raw_rows(odd_dir))


def test_query_planning_does_not_read_file_bytes(spark, odd_dir):
    files_df = listings.read_listing_files(spark, odd_dir)
    unreadable_df = files_df.withColumn(
        "file_bytes", F.raise_error("bytes were read").cast("binary")
    )
    for df in (unreadable_df, unreadable_df.withColumn("byte_count", F.lit(9))):
        records = read_records(df, STANDARD_COLUMNS)
        with pytest.raises(Exception, match="bytes were read"):
            records.collect()


def test_split_reads_match_whole_file_reads(spark, odd_dir, tmp_path):
    for row in pq.read_table(f"{odd_dir}/listing_files.parquet").to_pylist():
        (tmp_path / row["file_name"]).write_bytes(row["file_bytes"])
    (tmp_path / "notes.txt").write_text("Title\nnot a delivery")
    whole = read_files(spark, str(tmp_path))
    split = read_files(spark, str(tmp_path), max_whole_bytes=12)
    expected = read_records(whole, STANDARD_COLUMNS).collect()
    assert len(expected) == len(plain_listings.read_raw_rows(odd_dir))
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "150",
        "spark.sql.files.maxPartitionNum": "8",
    }
    with changed_settings(spark, split_conf):
        records = read_records(split, STANDARD_COLUMNS)
        inventory = describe_files(split)
    assert "Scan parquet" in get_physical_plan(records)
    assert_same_rows(records, expected)
    assert_same_rows(inventory, describe_files(whole))


@pytest.mark.parametrize("split_bytes", ["7", "23", "1m"])
def test_malformed_files_parse_identically_across_split_sizes(
    spark, tmp_path, split_bytes
):
    rng = random.Random(1)
    fragments = [
        b'"',
        b'"',
        b'""',
        b',"',
        b'",',
        b",",
        b"\n",
        b"\n",
        b"\r\n",
        b"\r",
        b"x",
        b"\xe9",
    ]
    contents = [
        STRAY_QUOTES_CSV,
        b'A,B\n55" TV,1\nplain,2\n40" TV,3\nlast,4',
        b'\xef\xbb\xbf"A\n",B\n\xe9,1\r',
    ]
    contents += [
        b"A,B\n" + b"".join(rng.choices(fragments, k=rng.randint(1, 45)))
        for _ in range(120)
    ]
    for i, content in enumerate(contents):
        (tmp_path / f"{i}.csv").write_bytes(content)
    whole = read_records(read_files(spark, str(tmp_path)), {"A": "a", "B": "b"})
    split_conf = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.maxPartitionNum": "8",
    }
    with changed_settings(spark, split_conf):
        split = read_records(
            read_files(spark, str(tmp_path), max_whole_bytes=0), {"A": "a", "B": "b"}
        )
    assert_same_rows(split, whole)
    product_names = values(split.filter("file_name LIKE '%/1.csv'"), "a")
    assert sorted(product_names) == ['40" TV', '55" TV', "last", "plain"]
