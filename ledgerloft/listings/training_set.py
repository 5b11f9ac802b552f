"""Build the price model's training set from stored listings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloft.functions.numbers import finite, finite_or_zero, flag
from ledgerloft.functions.text import first_keyword
from ledgerloft.sources.schemas import require_columns

# Title keywords in order of precedence, and the fallback property type when none match.
PROPERTY_KEYWORDS = ("cabin", "house", "apartment", "villa", "chalet")
OTHER_PROPERTY = "other"

# Exclusive bounds for a valid nightly price, in dollars.
PRICE_BOUNDS = (0, 10_000)

_NEEDED_COLUMNS = (
    "listing_id",
    "title",
    "luxe_name",
    "regular_price",
    "desert_price",
    "number_of_beds",
    "rating",
)


def final_price() -> Column:
    """Return the desert price, falling back to the regular price. Offers are ignored."""
    return F.coalesce(finite(F.col("desert_price")), finite(F.col("regular_price")))


def property_type(title: Column) -> Column:
    """Infer the property type by case-sensitive match: `Treehouse` is a house, `Cabin` is other."""
    return first_keyword(title, PROPERTY_KEYWORDS, OTHER_PROPERTY)


def is_luxe() -> Column:
    """Return 1 if the listing has a luxe name, otherwise 0."""
    return flag(F.col("luxe_name").isNotNull())


def filter_by_price_bounds(
    listings: DataFrame, bounds: tuple[float, float] = PRICE_BOUNDS
) -> DataFrame:
    """Return the listings whose final price is strictly between the bounds."""
    low, high = bounds
    return listings.filter((final_price() > low) & (final_price() < high))


def training_set(
    listings: DataFrame,
    bounds: tuple[float, float] = PRICE_BOUNDS,
    keep: Sequence[Column] = (),
) -> DataFrame:
    """Return one training row per listing with a valid price, plus any extra columns in `keep`."""
    require_columns(listings, _NEEDED_COLUMNS, "listings")
    return filter_by_price_bounds(listings, bounds).select(
        "listing_id",
        finite(F.col("regular_price")).alias("regular_price"),
        finite_or_zero(F.col("number_of_beds")).alias("number_of_beds"),
        finite_or_zero(F.col("rating")).alias("rating"),
        flag(finite(F.col("desert_price")).isNotNull()).alias("is_desert"),
        is_luxe().alias("is_luxe"),
        final_price().alias("final_price"),
        property_type(F.col("title")).alias("property_type"),
        *keep,
    )
