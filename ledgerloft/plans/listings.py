"""Queries that ingest, clean and profile rental listings."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerloft.functions.dates import DEFAULT_DATE_FORMATS, DateFormat
from ledgerloft.listings import cleaning, loading, reports
from ledgerloft.listings.training_set import training_set
from ledgerloft.models.price import PRICE_INPUTS
from ledgerloft.sources.csv_files import read_records
from ledgerloft.sources.datasets import read_dataset
from ledgerloft.sources.folders import new_work_folder
from ledgerloft.sources.tables import Table

FEEDS = ("main", "luxe", "desert")
# The defaults plus day-first dates, ISO 8601, and the start of a date range such as `Jun 9 - 13`.
FEED_DATE_FORMATS = (
    *DEFAULT_DATE_FORMATS,
    DateFormat("dd/MM/yyyy"),
    DateFormat("yyyy-MM-ddTHH:mm:ss"),
    DateFormat("MMM d - #", year=2024),
)


def read_listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source CSV files, one row per file."""
    return read_dataset(spark, data_dir, "listing_files")


def read_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the raw string-typed tables, keyed by feed name."""
    return {feed: read_dataset(spark, data_dir, f"{feed}_listings") for feed in FEEDS}


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed listings table from the latest load."""
    return read_dataset(spark, data_dir, "stored_listings")


def ingest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the source files into a catalog table and return its standard columns."""
    return _ingest_to_catalog(spark, data_dir, DEFAULT_DATE_FORMATS).select(
        *loading.LOADED_COLUMNS
    )


def ingest_with_date_formats(
    spark: SparkSession,
    data_dir: str,
    date_formats: Sequence[DateFormat] = FEED_DATE_FORMATS,
) -> DataFrame:
    """Ingest the source files and return each listing's raw date, parsed date and matching format number."""
    loaded_df = _ingest_to_catalog(spark, data_dir, date_formats)
    return loaded_df.select(
        "file_id", "record_no", "date_text", "format_no", "listing_date"
    )


def quarantined_listing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the source files and return the raw quarantined records with their rejection reasons."""
    store = loading.ListingStore(spark, new_work_folder(spark, "listings"))
    store.replace_from_files(read_listing_files(spark, data_dir))
    return store.quarantine.read()


def preview_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five stored listings for spot-checking a load."""
    return loading.preview(read_listings(spark, data_dir))


def listing_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source file's encoding, headers and malformed records."""
    return loading.file_inventory(read_listing_files(spark, data_dir))


def union_listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the records of all source files, as strings under the standard column names."""
    records_df = read_records(
        read_listing_files(spark, data_dir), cleaning.STANDARD_COLUMNS
    )
    return records_df.drop("file_name", "other_fields", "record_text")


def clean_listing_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the feeds into one typed table. Rows with an unparseable price go to a quarantine table."""
    accepted_df, rejected_df = loading.validate_feeds(read_feeds(spark, data_dir))
    Table(spark, new_work_folder(spark, "feed-quarantine")).replace(rejected_df)
    return accepted_df


def validate_listing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every unparseable value in the feeds and whether it is rejected or defaulted."""
    return cleaning.find_unparseable_values(
        cleaning.union_feeds(read_feeds(spark, data_dir))
    )


def listing_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, default and distinct values in each column of the listings table."""
    return reports.column_profile(read_listings(spark, data_dir))


def listing_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings priced within the valid range, with their flags and property type."""
    return training_set(read_listings(spark, data_dir))


def price_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings that the price filter keeps or drops, by reason."""
    return reports.price_filter_outcomes(read_listings(spark, data_dir))


def property_type_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the property types that the price model will encode, with their listing counts."""
    return reports.property_types(read_listings(spark, data_dir), PRICE_INPUTS.prefix)


def listing_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize nightly prices by property type, desert flag and luxe flag, with subtotals."""
    return reports.price_summary(read_listings(spark, data_dir))


def clip_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive price bounds per property type from the data, for comparison with the fixed bounds."""
    return reports.clipped_price_ranges(read_listings(spark, data_dir))


def _ingest_to_catalog(
    spark: SparkSession, data_dir: str, date_formats: Sequence[DateFormat]
) -> DataFrame:
    table_name = f"ledgerloft_{uuid.uuid4().hex}.listings"
    location = new_work_folder(spark, "namespace")
    loading.ingest_files(
        read_listing_files(spark, data_dir), table_name, location, date_formats
    )
    return spark.table(table_name)
