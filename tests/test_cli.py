"""In-process tests for the command-line interface."""

import logging

import pyarrow.parquet as pq
import pytest

from ledgerloft.cli import main
from ledgerloft.sources.datasets import read_input
from tests.support import ts, values


def run(command: str, **options) -> int:
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    return main([command, *flags])


def test_price_pipeline_end_to_end(spark, small_dir, tmp_path, caplog):
    files, listings, model, prices = (
        tmp_path / name for name in ("files", "listings", "model", "prices")
    )
    requests = f"{small_dir}/price_requests.parquet"
    files.mkdir()
    for file in pq.read_table(f"{small_dir}/listing_files.parquet").to_pylist():
        (files / file["file_name"]).write_bytes(file["file_bytes"])
    with caplog.at_level(logging.INFO, "ledgerloft"):
        assert run("ingest-listings", files=files, listings=listings) == 0
        assert run("train-price", listings=listings, model=model) == 0
        assert run("score-prices", model=model, requests=requests, output=prices) == 0
    scored_ids = values(read_input(spark, str(prices)), "request_id")
    assert sorted(scored_ids) == sorted(
        set(values(read_input(spark, requests), "request_id"))
    )
    assert all(
        text in caplog.text
        for text in ("loaded and verified", "test: R squared", "number_of_beds: ")
    )


def test_feature_pipeline_end_to_end(spark, small_dir, tmp_path):
    table, store, export = (
        tmp_path / name for name in ("transactions", "store", "export")
    )
    purchases = f"{small_dir}/incoming_transactions.parquet"
    customer_id = max(filter(None, values(read_input(spark, purchases), "customer_id")))
    assert run("load-transactions", purchases=purchases, transactions=table) == 0
    for day in ("2025-02-01", "2025-02-02", "2025-02-02"):
        assert run("publish-features", transactions=table, store=store, run_at=day) == 0
    assert (
        run("export-features", store=store, output=export, customers=customer_id) == 0
    )
    assert values(read_input(spark, str(export)), "customer_id") == [customer_id] * 2


def test_customer_jobs_share_catalog_tables(spark, small_dir, tmp_path):
    purchases = f"{small_dir}/incoming_transactions.parquet"
    customer_count = len(
        set(values(read_input(spark, purchases), "customer_id")) - {None}
    )
    assert (
        run("load-transactions", purchases=purchases, transactions="shop.transactions")
        == 0
    )
    assert (
        spark.table("shop.transactions").count() == read_input(spark, purchases).count()
    )
    for run_count, day in enumerate(("2025-02-01", "2025-02-02"), start=1):
        table_names = {"transactions": "shop.transactions", "store": "shop.features"}
        assert run("publish-features", **table_names, run_at=day) == 0
        assert spark.table("shop.features").count() == run_count * customer_count
    # Simulate a new session: without a metastore, catalog entries do not persist between commands.
    spark.sql("DROP VIEW shop.features")
    assert run("train-spend", store="shop.features", model=tmp_path) == 0


def test_ingest_accepts_custom_date_formats(spark, tmp_path):
    (tmp_path / "feed.csv").write_text("Date\n11 Jun")
    options = {"date_formats": "d MMM", "year": 2024}
    assert (
        run("ingest-listings", files=tmp_path, listings="rentals.dated", **options) == 0
    )
    assert values(spark.table("rentals.dated"), "listing_date") == [ts("2024-06-11")]


def test_stream_command_processes_only_new_files(spark, small_dir, tmp_path):
    inbox, table, checkpoint = (
        tmp_path / name for name in ("inbox", "transactions", "progress")
    )
    purchases = pq.read_table(f"{small_dir}/incoming_transactions.parquet")
    inbox.mkdir()
    for name in ("monday", "tuesday"):
        pq.write_table(purchases, inbox / f"{name}.parquet")
        assert (
            run(
                "stream-transactions",
                inbox=inbox,
                transactions=table,
                progress=checkpoint,
            )
            == 0
        )
    assert read_input(spark, str(table)).count() == 2 * len(purchases)


def test_run_query_resolves_query_by_name(spark, small_dir, tmp_path, capsys):
    assert (
        run(
            "run-query",
            query="listings.preview_listings",
            data=small_dir,
            output=tmp_path / "rows",
        )
        == 0
    )
    assert len(pq.read_table(tmp_path / "rows")) == 5
    with pytest.raises(SystemExit):
        run("run-query", query="listings.misspelled", data=small_dir, output=tmp_path)
    assert "no query listings.misspelled" in capsys.readouterr().err


def test_missing_model_prints_error_and_exits_nonzero(
    spark, small_dir, tmp_path, capsys
):
    store = f"{small_dir}/feature_store.parquet"
    assert run("score-spend", model=tmp_path, store=store, output=tmp_path) == 1
    assert capsys.readouterr().err.startswith("error: no model is saved")


def test_missing_or_empty_input_directory_writes_nothing(spark, tmp_path, capsys):
    for input_dir in (tmp_path, tmp_path / "misspelled"):
        assert (
            run("ingest-listings", files=input_dir, listings=tmp_path / "listings") == 1
        )
        assert capsys.readouterr().err.count("\n") == 1
    assert not list(tmp_path.iterdir())
