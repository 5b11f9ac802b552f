"""Parse raw listing strings into typed columns and fill missing values with defaults."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloft.functions.dates import DEFAULT_DATE_FORMATS, DateFormat, parse_time
from ledgerloft.functions.parsing import (
    marker_to_null,
    parse_decimal,
    parse_dollars,
    parse_first_number,
)
from ledgerloft.functions.times import time_literal
from ledgerloft.operators.reshaping import union_all

# Maps feed headers to standard column names. Two of the headers differ only in case.
STANDARD_COLUMNS = {
    "Title": "title",
    "Detail": "detail",
    "Details": "additional_details",
    "Date": "listing_date",
    "Price(in dollar)": "regular_price",
    "Price(In dollar)": "desert_price",
    "Offer price(in dollar)": "offer_price",
    "Review and rating": "review_rating",
    "Number of bed": "number_of_beds",
    "Luxe name": "luxe_name",
    "Distance": "distance",
    "Desert name": "desert_name",
    "Rating": "rating",
}

# Defaults for missing or unparseable values. Prices have no default.
DEFAULTS = {
    "rating": 0.0,
    "number_of_beds": 0.0,
    "review_rating": "No reviews",
    "distance": "Unknown",
    "listing_date": datetime(1900, 1, 1),
}

LISTING_COLUMNS = tuple(STANDARD_COLUMNS.values())
PRICE_COLUMNS = ("regular_price", "desert_price", "offer_price")

_PARSERS = dict.fromkeys(PRICE_COLUMNS, parse_dollars) | {
    "listing_date": parse_time,
    "number_of_beds": parse_first_number,
    "rating": parse_decimal,
}


def default_value(name: str) -> Column:
    """Return a column's default as a literal, or null if it has none."""
    value = DEFAULTS.get(name)
    return time_literal(value) if isinstance(value, datetime) else F.lit(value)


def union_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union raw feeds by column name, returning `feed`, their key columns and all standard columns.

    Missing columns and missing-value markers become null. Duplicate rows are preserved.
    """
    union_df = union_all(
        df.select(F.lit(feed_name).alias("feed"), "*")
        for feed_name, df in feeds.items()
    )

    def normalize_column(name: str) -> Column:
        value = F.col(name) if name in union_df.columns else F.lit(None)
        return marker_to_null(value.cast("string")).alias(name)

    return union_df.select(
        *union_df.drop(*LISTING_COLUMNS).columns,
        *map(normalize_column, LISTING_COLUMNS),
    )


def clean(
    raw_df: DataFrame, date_formats: Sequence[DateFormat] = DEFAULT_DATE_FORMATS
) -> DataFrame:
    """Parse the standard columns into their target types and fill in defaults.

    Adds a rejection `reason` column, which is null unless the row has an unparseable price.
    """
    rejection_reasons = [
        F.when(_is_unparseable(name), F.concat(F.lit(f"unreadable {name}: "), name))
        for name in PRICE_COLUMNS
    ]
    column_exprs = {name: F.col(name) for name in DEFAULTS}
    parsers = _PARSERS | {"listing_date": lambda text: parse_time(text, date_formats)}
    column_exprs |= {name: parse(F.col(name)) for name, parse in parsers.items()}
    column_exprs |= {
        name: F.coalesce(column_exprs[name], default_value(name)) for name in DEFAULTS
    }
    return raw_df.withColumns(column_exprs | {"reason": F.coalesce(*rejection_reasons)})


def find_unparseable_values(raw_df: DataFrame) -> DataFrame:
    """Return each value `clean` cannot parse and its `effect`: row 'rejected' or value 'defaulted'."""
    key_cols = raw_df.drop(*LISTING_COLUMNS).columns
    unparseable_values = [
        F.when(_is_unparseable(name), F.col(name)).alias(name) for name in _PARSERS
    ]
    effect = F.when(F.col("column_name").isin(*PRICE_COLUMNS), "rejected").otherwise(
        "defaulted"
    )
    return (
        raw_df.select(*key_cols, *unparseable_values)
        .unpivot(key_cols, list(_PARSERS), "column_name", "raw_value")
        .filter("raw_value IS NOT NULL")
        .withColumn("effect", effect)
    )


def _is_unparseable(name: str) -> Column:
    return F.col(name).isNotNull() & _PARSERS[name](F.col(name)).isNull()
