"""Load source files or feeds into the listings table and quarantine invalid records."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgerloft.errors import RowCountError
from ledgerloft.functions.dates import (
    DEFAULT_DATE_FORMATS,
    DateFormat,
    first_matching_format,
)
from ledgerloft.listings.cleaning import (
    LISTING_COLUMNS,
    STANDARD_COLUMNS,
    clean,
    union_feeds,
)
from ledgerloft.listings.table import ListingTable
from ledgerloft.reporting import log_message, log_list
from ledgerloft.sources import catalog
from ledgerloft.sources.csv_files import describe_files, read_records
from ledgerloft.sources.tables import BatchId, Table, WriteResult

PREVIEW_ROWS = 5
PREVIEW_COLUMNS = ("listing_id", "title", "regular_price", "number_of_beds", "rating")
LOADED_COLUMNS = ("listing_id", "file_id", "record_no", *LISTING_COLUMNS)


class ValidationResult(NamedTuple):
    """Valid listings, and rejected records with their `reason` and `record_text`."""

    accepted: DataFrame
    rejected: DataFrame


@dataclass(frozen=True)
class LoadReport:
    """Verified row counts for a load, with a preview of the loaded rows."""

    loaded: int
    quarantined: int
    preview: list[Row]


def file_inventory(files: DataFrame) -> DataFrame:
    """Summarize each file and how its headers map to standard columns, without ingesting it."""
    header_map = F.map_from_arrays(
        F.lit(list(STANDARD_COLUMNS)), F.lit(list(LISTING_COLUMNS))
    )
    return describe_files(files).select(
        "file_id",
        "encoding",
        "headers",
        F.transform(
            "headers", lambda header: F.coalesce(header_map[header], header)
        ).alias("standard_names"),
        F.size(F.filter("headers", lambda header: header_map[header].isNull())).alias(
            "unknown_headers"
        ),
        "record_count",
        "short_records",
        "long_records",
    )


def preview(listings: DataFrame) -> DataFrame:
    """Return the preview columns of the listings with the lowest IDs, for manual inspection."""
    return listings.select(*PREVIEW_COLUMNS).orderBy("listing_id").limit(PREVIEW_ROWS)


def validate_feeds(
    feeds: Mapping[str, DataFrame],
    date_formats: Sequence[DateFormat] = DEFAULT_DATE_FORMATS,
) -> ValidationResult:
    """Clean feeds that already have standard string columns, separating accepted and rejected rows."""
    raw_df = union_feeds(feeds)
    key_cols = raw_df.drop(*LISTING_COLUMNS).columns
    cleaned_df = clean(
        raw_df.withColumn("record_text", F.to_json(F.struct(*LISTING_COLUMNS))),
        date_formats,
    )
    return ValidationResult(
        cleaned_df.filter("reason IS NULL").drop("reason", "record_text"),
        cleaned_df.filter("reason IS NOT NULL").select(
            *key_cols, "reason", "record_text"
        ),
    )


class ListingStore:
    """The listings table and its quarantine table. Every input record is written to one of them.

    `location` is a folder path or a catalog table name. Listings loaded from files also store the raw
    `date_text`, the `format_no` of the first match in `date_formats`, and a column per unknown header.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        date_formats: Sequence[DateFormat] = DEFAULT_DATE_FORMATS,
    ):
        self.listings = ListingTable(spark, location)
        self.quarantine = Table(
            spark, f"{self.listings.name or self.listings.location}_quarantine"
        )
        self.date_formats = date_formats

    def replace_from_files(self, files: DataFrame, *batch_ids: BatchId) -> LoadReport:
        """Overwrite both tables with records from CSV files."""
        loaded, quarantined = self.listings.load_records(
            self._cleaned(files), self.quarantine.replace, batch_ids, replace=True
        )
        counts = dict(loaded.rows.groupBy("format_no").count().collect())
        labels = {
            format_no: fmt.pattern
            for format_no, fmt in enumerate(self.date_formats, start=1)
        }
        labels[None] = "left at the default"
        log_list(
            "rows by date format",
            [f"{label}: {counts.get(key, 0)}" for key, label in labels.items()],
        )
        return self._report(loaded, quarantined)

    def replace_from_feeds(self, feeds: Mapping[str, DataFrame]) -> LoadReport:
        """Overwrite both tables with rows from raw feeds, writing the listings table last."""
        accepted_df, rejected_df = validate_feeds(feeds, self.date_formats)
        quarantined = self.quarantine.replace(rejected_df)
        return self._report(self.listings.replace(accepted_df), quarantined)

    def append_files(self, files: DataFrame, batch_id: BatchId) -> None:
        """Idempotently append a batch of CSV files, evolving the schema for new headers."""
        if not self.listings.holds(batch_id):
            self.listings.load_records(
                self._cleaned(files),
                lambda df: self.quarantine.append(df, batch_id),
                [batch_id],
                replace=False,
            )

    def _cleaned(self, files: DataFrame) -> DataFrame:
        date_text = F.col("listing_date")
        audit_cols = {
            "date_text": date_text,
            "format_no": first_matching_format(date_text, self.date_formats),
        }
        cleaned_df = clean(
            read_records(files, STANDARD_COLUMNS).withColumns(audit_cols),
            self.date_formats,
        )
        reason = F.when(F.col("too_long"), "more fields than headers").otherwise(
            F.col("reason")
        )
        rejected_text = F.when(reason.isNotNull(), F.col("record_text"))
        return cleaned_df.withColumns(
            {"reason": reason, "record_text": rejected_text}
        ).drop("too_long")

    def _report(self, loaded: WriteResult, quarantined: WriteResult) -> LoadReport:
        preview_rows = preview(loaded.rows).collect()
        log_message(
            "loaded and verified %d listings, quarantined %d",
            loaded.count,
            quarantined.count,
        )
        log_list(f"first rows of {self.listings.location}", preview_rows)
        return LoadReport(loaded.count, quarantined.count, preview_rows)


def ingest_files(
    files: DataFrame,
    table_name: str,
    namespace_location: str | None = None,
    date_formats: Sequence[DateFormat] = DEFAULT_DATE_FORMATS,
) -> LoadReport:
    """Overwrite the catalog tables `namespace.table` and `namespace.table_quarantine` from CSV files."""
    spark = files.sparkSession
    catalog.create_namespace(
        spark, catalog.get_namespace(spark, table_name), namespace_location
    )
    report = ListingStore(spark, table_name, date_formats).replace_from_files(files)
    table_row_count = spark.table(table_name).count()
    if table_row_count != report.loaded:
        raise RowCountError(
            f"loaded {report.loaded} rows, but {table_name} shows {table_row_count}"
        )
    return report
