"""Run the listing and customer jobs.

An input or output table is treated as a path if it contains a slash, otherwise as a catalog name.
Inputs may also be plain Parquet.
"""

import argparse
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ledgerloft import workflows
from ledgerloft.customers.loading import load_batches, transactions_table
from ledgerloft.errors import LedgerloftError
from ledgerloft.functions.dates import DEFAULT_DATE_FORMATS, DateFormat
from ledgerloft.listings.loading import ListingStore
from ledgerloft.models import price, spend
from ledgerloft.reporting import LOGGER, log_message
from ledgerloft.session import build_session
from ledgerloft.sources.csv_files import read_files
from ledgerloft.sources.datasets import read_input
from ledgerloft.sources.schemas import PRICE_REQUESTS_SCHEMA, PURCHASES_SCHEMA
from ledgerloft.sources.sorted_files import write_sorted
from ledgerloft.sources.tables import Table
from ledgerloft.store import publishing, versions
from ledgerloft.store.feature_store import FeatureStore
from ledgerloft.streaming.answers import price_requests
from ledgerloft.streaming.listings import load_files
from ledgerloft.streaming.purchases import append_transactions
from ledgerloft.streaming.runner import (
    Schedule,
    read_csv_file_stream,
    read_parquet_stream,
)


def ingest_listings(
    spark: SparkSession,
    files: str,
    listings: str,
    date_formats: list[str] | None,
    year: int | None,
) -> None:
    """Overwrite the listings table with cleaned records from CSV files."""
    ListingStore(
        spark, listings, _resolve_date_formats(date_formats, year)
    ).replace_from_files(read_files(spark, files))


def train_price(spark: SparkSession, listings: str, model: str) -> None:
    """Train, evaluate and save the price model."""
    price.train(read_input(spark, listings), model)


def score_prices(spark: SparkSession, model: str, requests: str, output: str) -> None:
    """Score every price request with the saved model."""
    write_result = Table(spark, output).replace(
        price.score_requests(model, read_input(spark, requests))
    )
    log_message("priced %d requests", write_result.count)


def files_to_prices(
    spark: SparkSession, files: str, requests: str, output: str, run_at: datetime
) -> None:
    """Ingest, train and score. Pass the same run timestamp to resume an interrupted run."""
    files_df = read_files(spark, files)
    requests_df = read_input(spark, requests)
    workflows.run_pricing_pipeline(files_df, requests_df, output, run_at.isoformat())


def load_transactions(spark: SparkSession, purchases: str, transactions: str) -> None:
    """Load each delivered batch that is not yet in the transactions table."""
    load_batches(transactions_table(spark, transactions), read_input(spark, purchases))


def load_and_publish(
    spark: SparkSession, purchases: str, transactions: str, store: str, run_at: datetime
) -> None:
    """Load incoming purchases and publish the features computed from them."""
    table = transactions_table(spark, transactions)
    publishing.load_and_publish(
        read_input(spark, purchases), table, FeatureStore(spark, store), run_at
    )


def publish_features(
    spark: SparkSession, transactions: str, store: str, run_at: datetime
) -> None:
    """Publish features computed from the full transaction history."""
    publishing.publish_history(
        read_input(spark, transactions), FeatureStore(spark, store), run_at
    )


def export_features(
    spark: SparkSession, store: str, output: str, customers: list[str] | None
) -> None:
    """Export every feature version for some or all customers to a new folder, newest first."""
    filtered_df = versions.filter_by_customers(read_input(spark, store), customers)
    write_sorted(filtered_df, versions.newest_first_order(), output)


def train_spend(spark: SparkSession, store: str, model: str) -> None:
    """Train, evaluate and save the spend model."""
    spend.train(read_input(spark, store), model)


def score_spend(spark: SparkSession, model: str, store: str, output: str) -> None:
    """Score every customer's latest features with the saved model."""
    write_result = Table(spark, output).replace(
        spend.score_customers(model, read_input(spark, store))
    )
    log_message("scored %d customers", write_result.count)


def transactions_to_model(
    spark: SparkSession, transactions: str, output: str, run_at: datetime
) -> None:
    """Publish features from the transaction history and train the spend model on them."""
    workflows.run_spend_training_pipeline(
        read_input(spark, transactions), output, run_at
    )


def stream_listings(
    spark: SparkSession,
    inbox: str,
    listings: str,
    progress: str,
    interval: str | None,
    date_formats: list[str] | None,
    year: int | None,
) -> None:
    """Append cleaned records from incoming CSV files, loading each file exactly once."""
    store = ListingStore(spark, listings, _resolve_date_formats(date_formats, year))
    load_files(
        read_csv_file_stream(spark, inbox), store, Schedule(progress, interval)
    ).awaitTermination()


def stream_transactions(
    spark: SparkSession,
    inbox: str,
    transactions: str,
    progress: str,
    interval: str | None,
) -> None:
    """Append purchases from incoming Parquet files exactly once."""
    table = transactions_table(spark, transactions)
    stream_config = Schedule(progress, interval)
    append_transactions(
        read_parquet_stream(spark, inbox, PURCHASES_SCHEMA), table, stream_config
    ).awaitTermination()


def stream_prices(
    spark: SparkSession,
    inbox: str,
    model: str,
    output: str,
    progress: str,
    interval: str | None,
) -> None:
    """Score price requests from incoming Parquet files exactly once."""
    table = Table(spark, output, sorted_by=["request_id"])
    stream_config = Schedule(progress, interval)
    price_requests(
        read_parquet_stream(spark, inbox, PRICE_REQUESTS_SCHEMA),
        model,
        table,
        stream_config,
    ).awaitTermination()


def run_query(
    spark: SparkSession, query: Callable[..., DataFrame], data: str, output: str
) -> None:
    """Write the result of a predefined query to a new Parquet folder."""
    query(spark, data).write.parquet(output)


_COMMANDS = (
    ingest_listings,
    train_price,
    score_prices,
    files_to_prices,
    load_transactions,
    load_and_publish,
    publish_features,
    export_features,
    train_spend,
    score_spend,
    transactions_to_model,
    stream_listings,
    stream_transactions,
    stream_prices,
    run_query,
)

_REQUIRED_OPTIONS = {
    "files": "a CSV file, or a folder of them",
    "listings": "the listings table",
    "requests": "the price requests",
    "purchases": "the delivered purchases",
    "transactions": "the transactions table",
    "store": "the feature store",
    "model": "the model folder",
    "output": "the folder to write",
    "inbox": "the folder in which files arrive",
    "progress": "the folder in which the stream keeps its checkpoint",
    "data": "a folder with one <table>.parquet per table",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    master = options.pop("master")
    logging.basicConfig(stream=sys.stdout, format="%(message)s")
    LOGGER.setLevel(logging.INFO)
    try:
        command(build_session(master), **options)
    except (LedgerloftError, AnalysisException) as error:
        print(f"error: {str(error).splitlines()[0]}", file=sys.stderr)
        return 1
    return 0


def _resolve_date_formats(
    patterns: list[str] | None, year: int | None
) -> Sequence[DateFormat]:
    return (
        [DateFormat(pattern, year) for pattern in patterns]
        if patterns
        else DEFAULT_DATE_FORMATS
    )


def _find_query(name: str) -> Callable[..., DataFrame]:
    try:
        return pkgutil.resolve_name(f"ledgerloft.plans.{name.replace('.', ':')}")
    except (ImportError, AttributeError, ValueError):
        raise argparse.ArgumentTypeError(
            f"ledgerloft.plans has no query {name}"
        ) from None


def _build_parser() -> argparse.ArgumentParser:
    options = {
        name: {"help": help_text, "required": True}
        for name, help_text in _REQUIRED_OPTIONS.items()
    }
    options["customers"] = {"help": "customer ids; all if none is given", "nargs": "*"}
    options["interval"] = {
        "help": "how often to look, as in '1 minute'; by default just once"
    }
    options["date_formats"] = {
        "help": "patterns such as dd.MM.yyyy; the first that fits wins",
        "nargs": "+",
    }
    options["year"] = {"help": "the year of dates whose pattern has none", "type": int}
    options["query"] = {
        "help": "as in store.feature_store_audit",
        "type": _find_query,
        "required": True,
    }
    options["run_at"] = {
        "help": "the time that names this run, as in 2025-02-01T00:00; by default now",
        "type": datetime.fromisoformat,
        "default": datetime.now(),
    }
    parser = argparse.ArgumentParser(prog="ledgerloft", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in _COMMANDS:
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in list(inspect.signature(command).parameters)[1:]:
            subparser.add_argument(f"--{option.replace('_', '-')}", **options[option])
    return parser
