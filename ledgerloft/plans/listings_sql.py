"""DuckDB reference SQL for the listing queries."""

from ledgerloft.functions.parsing import MISSING_MARKERS
from ledgerloft.listings.cleaning import LISTING_COLUMNS


def finite_sql(column: str) -> str:
    """Build a SQL expression that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({column}) THEN {column} END"


def _parse_decimal_sql(text: str) -> str:
    trimmed = f"trim({text}, ' ')"
    return f"CAST(CASE WHEN {trimmed} SIMILAR TO '[+-]?[0-9]+([.][0-9]+)?' THEN {trimmed} END AS DOUBLE)"


def _parse_price_sql(text: str) -> str:
    return _parse_decimal_sql(f"replace(replace({text}, '$', ''), ',', '')")


def _parse_beds_sql(text: str) -> str:
    return f"CAST(nullif(regexp_extract({text}, '[0-9]+'), '') AS DOUBLE)"


def _parse_timestamp_sql(text: str) -> str:
    return rf"""CASE
        WHEN {text} SIMILAR TO '\d\d\d\d-\d\d-\d\d' THEN try_strptime({text}, '%Y-%m-%d')
        WHEN {text} SIMILAR TO '\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d'
            THEN try_strptime({text}, '%Y-%m-%d %H:%M:%S')
        WHEN {text} SIMILAR TO '\d\d/\d\d/\d\d\d\d' THEN try_strptime({text}, '%m/%d/%Y') END"""


def _property_type_sql(title: str) -> str:
    keywords = "['cabin', 'house', 'apartment', 'villa', 'chalet']"
    return f"coalesce([word FOR word IN {keywords} IF contains({title}, word)][1], 'other')"


_NORMALIZED_TEXT_COLUMNS = ", ".join(
    f"CASE WHEN {name} NOT IN {MISSING_MARKERS} THEN {name} END AS {name}"
    for name in LISTING_COLUMNS
)
_NORMALIZED_FEEDS = f"""
SELECT feed, row_no, {_NORMALIZED_TEXT_COLUMNS}
FROM (SELECT 'main' AS feed, * FROM main_listings
      UNION ALL BY NAME SELECT 'luxe' AS feed, * FROM luxe_listings
      UNION ALL BY NAME SELECT 'desert' AS feed, * FROM desert_listings)
"""

_PRICED_LISTINGS = f"""
SELECT listing_id, {finite_sql("regular_price")} AS regular_price,
       coalesce({finite_sql("number_of_beds")}, 0) AS number_of_beds,
       coalesce({finite_sql("rating")}, 0) AS rating,
       CAST({finite_sql("desert_price")} IS NOT NULL AS INT) AS is_desert,
       CAST(luxe_name IS NOT NULL AS INT) AS is_luxe,
       coalesce({finite_sql("desert_price")}, {finite_sql("regular_price")}) AS final_price,
       {_property_type_sql("title")} AS property_type, title, listing_date
FROM stored_listings
"""

USABLE_LISTINGS = (
    f"SELECT * FROM ({_PRICED_LISTINGS}) WHERE final_price > 0 AND final_price < 10000"
)

TRAINING_SET = f"SELECT * EXCLUDE (title, listing_date) FROM ({USABLE_LISTINGS})"

FIRST_LISTINGS = """
SELECT listing_id, title, regular_price, number_of_beds, rating
FROM stored_listings ORDER BY listing_id LIMIT 5
"""

CLEAN_FEEDS = f"""
SELECT * REPLACE (
    coalesce({_parse_timestamp_sql("t.listing_date")}, TIMESTAMP '1900-01-01') AS listing_date,
    {_parse_price_sql("t.regular_price")} AS regular_price,
    {_parse_price_sql("t.desert_price")} AS desert_price,
    {_parse_price_sql("t.offer_price")} AS offer_price,
    coalesce(review_rating, 'No reviews') AS review_rating,
    coalesce({_parse_beds_sql("t.number_of_beds")}, 0) AS number_of_beds,
    coalesce(distance, 'Unknown') AS distance,
    coalesce({_parse_decimal_sql("t.rating")}, 0) AS rating)
FROM ({_NORMALIZED_FEEDS}) t
WHERE (t.regular_price IS NULL OR {_parse_price_sql("t.regular_price")} IS NOT NULL)
  AND (t.desert_price IS NULL OR {_parse_price_sql("t.desert_price")} IS NOT NULL)
  AND (t.offer_price IS NULL OR {_parse_price_sql("t.offer_price")} IS NOT NULL)
"""

UNPARSEABLE_VALUES = f"""
SELECT feed, row_no, column_name, raw_value,
       CASE WHEN column_name LIKE '%price' THEN 'rejected' ELSE 'defaulted' END AS effect
FROM ({_NORMALIZED_FEEDS}) UNPIVOT (raw_value FOR column_name IN (
    regular_price, desert_price, offer_price, listing_date, number_of_beds, rating))
WHERE CASE column_name
    WHEN 'listing_date' THEN {_parse_timestamp_sql("raw_value")} IS NULL
    WHEN 'number_of_beds' THEN {_parse_beds_sql("raw_value")} IS NULL
    WHEN 'rating' THEN {_parse_decimal_sql("raw_value")} IS NULL
    ELSE {_parse_price_sql("raw_value")} IS NULL END
"""

_DEFAULTS = {
    "rating": "0",
    "number_of_beds": "0",
    "review_rating": "'No reviews'",
    "distance": "'Unknown'",
    "listing_date": "TIMESTAMP '1900-01-01'",
}
_NUMERIC_COLUMNS = (
    "regular_price",
    "desert_price",
    "offer_price",
    "number_of_beds",
    "rating",
)


def _column_profile_sql(name: str) -> str:
    # Avoid isnan(): DuckDB would evaluate it from the Parquet statistics, which exclude NaN.
    value = (
        f"CASE WHEN {name}::VARCHAR NOT LIKE '%nan' THEN {name} END"
        if name in _NUMERIC_COLUMNS
        else name
    )
    return f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({value}) AS null_rows,
           count(*) FILTER ({name} = {_DEFAULTS.get(name, "NULL")}) AS default_rows,
           count(DISTINCT {value}) AS distinct_values
    FROM stored_listings"""


COLUMN_PROFILE = " UNION ALL ".join(
    map(_column_profile_sql, ["listing_id", *LISTING_COLUMNS])
)

PRICE_FILTER_OUTCOMES = f"""
SELECT CASE WHEN is_desert = 1 THEN 'desert'
            WHEN final_price IS NOT NULL THEN 'regular' ELSE 'none' END AS price_source,
       is_luxe,
       CASE WHEN final_price IS NULL THEN 'no_price' WHEN final_price <= 0 THEN 'too_low'
            WHEN final_price >= 10000 THEN 'too_high' ELSE 'kept' END AS outcome,
       count(*) AS listings, count(*) / (SELECT count(*) FROM stored_listings) AS share
FROM ({_PRICED_LISTINGS}) GROUP BY 1, 2, 3
"""

_LOWERED_TITLE = (
    "translate(title, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

PROPERTY_TYPES = f"""
SELECT property_type, CAST(row_number() OVER (ORDER BY property_type) - 1 AS INT) AS type_index,
       'PROPERTY_' || property_type AS indicator_name, count(*) AS listings,
       count(*) FILTER (property_type <> {_property_type_sql(_LOWERED_TITLE)}) AS case_dependent
FROM ({USABLE_LISTINGS}) GROUP BY property_type
"""

PRICE_SUMMARY = f"""
SELECT coalesce(t.property_type, 'all') AS property_type, coalesce(t.is_desert, -1) AS is_desert,
       coalesce(t.is_luxe, -1) AS is_luxe, count(*) AS listings, avg(final_price) AS mean_price,
       median(final_price) AS median_price, min(final_price) AS min_price,
       max(final_price) AS max_price,
       sum(final_price) FILTER (number_of_beds > 0) / sum(number_of_beds) FILTER (number_of_beds > 0)
           AS price_per_bed,
       avg(rating) FILTER (rating > 0) AS mean_rating
FROM ({TRAINING_SET}) t
GROUP BY GROUPING SETS ((t.property_type, t.is_desert, t.is_luxe), (t.property_type), ())
"""
