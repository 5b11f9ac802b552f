"""Parse raw strings into typed values. Unparseable input returns null and never raises."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that represent missing data in spreadsheet and DataFrame exports.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_DECIMAL = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"


def marker_to_null(text: Column) -> Column:
    """Replace exact matches of a missing-value marker with null. Whitespace is not trimmed."""
    return F.when(~F.array_contains(F.expr(f"array{MISSING_MARKERS}"), text), text)


def parse_decimal(text: Column) -> Column:
    """Parse ASCII digits with an optional sign and fraction as a double, ignoring surrounding spaces."""
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def parse_dollars(text: Column) -> Column:
    """Parse a decimal that may contain dollar signs and thousands separators, such as `$1,234.50`."""
    return parse_decimal(F.translate(text, "$,", ""))


def parse_first_number(text: Column) -> Column:
    """Parse the first sequence of ASCII digits, e.g. 2 from `2 queen beds, 1 cot`."""
    return F.regexp_extract(text, "[0-9]+", 0).try_cast("double")
