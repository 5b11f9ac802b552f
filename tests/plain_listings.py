"""Standard-library reference implementation of listing ingestion, used to verify Spark's output."""

import csv
import io
import re
from datetime import datetime
from typing import NamedTuple

import pyarrow.parquet as pq

from ledgerloft.functions.parsing import MISSING_MARKERS
from ledgerloft.listings.cleaning import DEFAULTS, PRICE_COLUMNS, STANDARD_COLUMNS


class CsvFile(NamedTuple):
    """A decoded CSV file."""

    file_id: int
    encoding: str
    headers: list[str]
    records: list[list[str]]


def read_files(data_dir: str) -> list[CsvFile]:
    """Decode and parse the CSV files stored in the data directory's listing_files.parquet."""
    files = []
    for row in pq.read_table(f"{data_dir}/listing_files.parquet").to_pylist():
        try:
            encoding, text = "UTF-8", row["file_bytes"].decode("utf-8-sig")
        except UnicodeDecodeError:
            encoding, text = "ISO-8859-1", row["file_bytes"].decode("latin-1")
        lines = [line for line in csv.reader(io.StringIO(text, newline="")) if line]
        files.append(
            CsvFile(row["file_id"], encoding, lines[0] if lines else [], lines[1:])
        )
    return files


def read_raw_rows(data_dir: str) -> list[tuple]:
    """Return each record's file ID, record number, raw standard columns and extra-fields flag."""
    rows = []
    for file in read_files(data_dir):
        for record_no, record in enumerate(file.records, start=1):
            pairs = zip(file.headers, record, strict=False)
            fields = {
                header: field for header, field in pairs if field not in MISSING_MARKERS
            }
            has_extra_fields = len(record) > len(file.headers)
            rows.append(
                (
                    file.file_id,
                    record_no,
                    *map(fields.get, STANDARD_COLUMNS),
                    has_extra_fields,
                )
            )
    return rows


def split_loaded_and_rejected(data_dir: str) -> tuple[list[tuple], list[tuple]]:
    """Return the cleaned rows (without listing IDs) and the (file_id, record_no) of rejected records."""
    loaded, rejected = [], []
    for file_id, record_no, *fields, has_extra_fields in read_raw_rows(data_dir):
        raw = dict(zip(STANDARD_COLUMNS.values(), fields, strict=True))
        prices = {
            name: _parse_decimal(re.sub("[$,]", "", raw[name]))
            for name in PRICE_COLUMNS
            if raw[name]
        }
        if has_extra_fields or None in prices.values():
            rejected.append((file_id, record_no))
            continue
        beds_match = re.search("[0-9]+", raw["number_of_beds"] or "")
        row = raw | prices
        row["number_of_beds"] = beds_match and float(beds_match.group())
        row["rating"] = _parse_decimal(raw["rating"] or "")
        row["listing_date"] = _parse_timestamp(raw["listing_date"] or "")
        filled = [
            DEFAULTS.get(name) if value is None else value
            for name, value in row.items()
        ]
        loaded.append((file_id, record_no, *filled))
    return loaded, rejected


def _parse_decimal(text: str) -> float | None:
    return (
        float(text)
        if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text.strip(" "))
        else None
    )


def _parse_timestamp(text: str) -> datetime | None:
    for fmt in ("%Y-%m-%d", "%Y-%m-%d %H:%M:%S", "%m/%d/%Y"):
        try:
            parsed = datetime.strptime(text, fmt)
        except ValueError:
            continue
        if parsed.strftime(fmt) == text:
            return parsed
    return None
