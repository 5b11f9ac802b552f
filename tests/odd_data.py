"""Generate a small dataset of edge-case rows. All names, texts and malformed values are synthetic test data."""

import csv
import io
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerloft.customers.categories import CATEGORIES
from ledgerloft.listings.cleaning import STANDARD_COLUMNS

HOT_CUSTOMER = "walk-in"

_CUSTOMERS = [
    None,
    "",
    " ann",
    "ann",
    "Ann",
    "o'neil",
    "雑",
    *[f"c{i}" for i in range(30)],
]
_CATEGORIES = [
    *CATEGORIES * 3,
    "travel",
    None,
    "",
    "Grocery",
    "grocery ",
    "all",
    "café",
    "🛒",
    "～",
]
_NULL_AND_NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
_EDGE_TIMES = [
    None,
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime(1970, 1, 7, 23, 59, 59, 999998),
    datetime(2024, 3, 9, 2, 45),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 10, 1),
]
_FEATURES = [
    *[f"{stat}_transaction_amount" for stat in ("avg", "std", "min", "max")],
    "transaction_count",
    "total_amount",
    "most_frequent_category",
    "category_diversity",
    "customer_lifetime_days",
    "total_transactions",
    "weekend_transaction_ratio",
    "business_hour_ratio",
    *[
        f"{category}_{stat}_amount"
        for stat in ("count", "mean", "sum")
        for category in CATEGORIES
    ],
    *[
        f"rolling_{days}d_{stat}_amount"
        for days in (7, 30)
        for stat in ("mean", "std", "max")
    ],
    "avg_days_between_transactions",
]
_TITLES = [
    None,
    "",
    "Cabin",
    "Treehouse",
    "house with cabin",
    "village loft",
    "CHALET",
    "apartment é",
]
_FREE_TEXT_VALUES = [
    *_TITLES,
    "NA",
    " NA",
    'say "hi"',
    "a,b",
    "two\nlines",
    "gap\r\n\r\nhere",
    "back\\",
    '"',
    "\x85",
]
_PRICES = [
    *["$1,234.50", " 306 ", "$-1", "+7", "0"] * 6,
    None,
    "N/A",
    "$",
    "1e3",
    ".5",
    "5.",
    "5\n",
    "ask",
]
_TEXT_VALUES_BY_COLUMN = {
    "listing_date": [
        *[
            None,
            "2024-06-11",
            "2024-03-10 02:30:00",
            "06/11/2024",
            "2024-02-30",
            "31/07/2024",
        ],
        *[
            "2024-6-1",
            " 2024-06-11",
            "2024-06-11\n",
            "2024-06-11T08:30:00",
            "2024-06-11 25:00:00",
        ],
    ],
    "number_of_beds": [
        None,
        "2 beds",
        "1.5 beds",
        "Studio",
        "２ beds",
        "Sleeps 4, 2 beds",
        "9" * 25,
    ],
    "rating": [
        None,
        "4.85",
        " 4.5 ",
        "New",
        "4,7",
        "48",
        "NaN",
        "Infinity",
        "4d",
        "\t4",
    ],
    **dict.fromkeys(("regular_price", "desert_price", "offer_price"), _PRICES),
}
_FEED_COLUMNS = {
    "main": (
        "title",
        "detail",
        "regular_price",
        "offer_price",
        "review_rating",
        "rating",
    ),
    "luxe": ("luxe_name", "distance", "regular_price"),
    "desert": ("desert_name", "additional_details", "desert_price", "rating"),
}


def write_edge_case_data(output_dir: Path, seed: int = 7) -> str:
    """Write all ten tables as Parquet files and return the output directory."""
    rng = random.Random(seed)
    transactions = _generate_transactions(rng)
    feature_store = _generate_feature_store(rng)
    tables = {
        "customer_transactions": transactions,
        "incoming_transactions": _generate_delivery(rng, transactions),
        "feature_store": feature_store,
        "feature_lookups": _generate_lookups(rng, feature_store),
        "listing_files": _files(rng),
        "stored_listings": _listings(rng),
        "price_requests": _generate_requests(rng),
        **{
            f"{feed}_listings": _generate_feed(rng, columns)
            for feed, columns in _FEED_COLUMNS.items()
        },
    }
    for name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rng.sample(rows, len(rows))),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _random_customer_id(rng: random.Random) -> str | None:
    return HOT_CUSTOMER if rng.random() < 0.4 else rng.choice(_CUSTOMERS)


def _random_number(
    rng: random.Random, low: float, high: float, missing: float = 0.1
) -> float | None:
    return (
        rng.choice(_NULL_AND_NON_FINITE_VALUES)
        if rng.random() < missing
        else round(rng.uniform(low, high), 2)
    )


def _random_timestamp(rng: random.Random) -> datetime | None:
    """Return a random timestamp, biased towards ties and whole-day offsets to within a microsecond."""
    if rng.random() < 0.2:
        return rng.choice(_EDGE_TIMES)
    micros = rng.choice([-1, 0, 0, 1, 30_000_000, rng.randrange(86_400_000_000)])
    return datetime(2024, 9, 1) + timedelta(days=rng.randrange(60), microseconds=micros)


def _random_purchase(
    rng: random.Random, customer_id: str | None, missing: float = 0.1
) -> dict:
    return {
        "customer_id": customer_id,
        "transaction_date": _random_timestamp(rng),
        "transaction_amount": _random_number(rng, -20, 300, missing),
        "category": rng.choice(_CATEGORIES),
    }


def _generate_transactions(rng: random.Random) -> list[dict]:
    purchases = [_random_purchase(rng, _random_customer_id(rng)) for _ in range(1500)]
    for customer_id, n_rows in {
        "sparse": 300,
        "sparser": 40,
        "short": 9,
        "single": 1,
    }.items():
        purchases += [
            _random_purchase(rng, customer_id, missing=0.93) for _ in range(n_rows)
        ]
    for column in ("transaction_date", "transaction_amount", "category"):
        purchases += [
            _random_purchase(rng, f"no {column}") | {column: None} for _ in range(4)
        ]
    purchases += [
        _random_purchase(rng, "subscriber") | {"transaction_amount": 9.99}
        for _ in range(40)
    ]
    purchases += rng.choices(purchases, k=80)
    load_times = [
        datetime(2024, month, day) for month in (1, 3, 7, 9, 12) for day in (1, 20)
    ]
    load_times.append(datetime(2025, 1, 1))
    ids = rng.sample(range(-50, 5000), len(purchases))
    return [
        {
            "transaction_id": transaction_id,
            **purchase,
            "created_at": rng.choice(load_times),
        }
        for transaction_id, purchase in zip(ids, purchases, strict=True)
    ]


def _generate_delivery(
    rng: random.Random, existing_transactions: list[dict]
) -> list[dict]:
    customer_ids = [*[HOT_CUSTOMER] * 8, "newcomer", *_CUSTOMERS[:12]]
    purchases = [_random_purchase(rng, rng.choice(customer_ids)) for _ in range(400)]
    purchases += [
        {name: row[name] for name in purchases[0]}
        for row in rng.sample(existing_transactions, 60)
    ]
    purchases += rng.choices(purchases, k=90)
    return [
        {**purchase, "delivered_at": datetime(2024, 10, rng.randint(1, 6))}
        for purchase in purchases
    ]


def _generate_feature_store(rng: random.Random) -> list[dict]:
    def random_features() -> dict:
        features = {
            name: rng.choice([_random_number(rng, -3, 3), float(rng.randint(-2, 2))])
            for name in _FEATURES
        }
        return features | {"most_frequent_category": rng.choice(_CATEGORIES)}

    repeated_features = [random_features() for _ in range(2)]
    run_times = [datetime(2023, month, 1) for month in (3, 5, 9, 11)] + [
        datetime(2024, 9, 1)
    ]
    rows = []
    for feature_id in rng.sample(range(2000), 400):
        customer_id = _random_customer_id(rng) or rng.choice(
            ["", f"former {feature_id}"]
        )
        version = rng.choice([*repeated_features, random_features()]) | {
            "created_at": rng.choice(run_times)
        }
        rows.append({"feature_id": feature_id, "customer_id": customer_id, **version})
    return rows


def _generate_lookups(rng: random.Random, feature_store: list[dict]) -> list[dict]:
    def random_lookup_time() -> datetime | None:
        offset = timedelta(
            days=rng.choice([0, 0, -70, 9]), microseconds=rng.randint(-1, 1)
        )
        return (
            None
            if rng.random() < 0.1
            else rng.choice(feature_store)["created_at"] + offset
        )

    rows = [
        {
            "lookup_id": i,
            "customer_id": _random_customer_id(rng),
            "asked_at": random_lookup_time(),
        }
        for i in range(400)
    ]
    return rows + rng.choices(rows, k=100)


def _random_text(rng: random.Random, column: str) -> str | None:
    return rng.choice(_TEXT_VALUES_BY_COLUMN.get(column, _FREE_TEXT_VALUES))


def _generate_feed(rng: random.Random, feed_columns: tuple[str, ...]) -> list[dict]:
    columns = (*feed_columns, "listing_date", "number_of_beds")
    return [
        {"row_no": row_no, **{name: _random_text(rng, name) for name in columns}}
        for row_no in range(150)
    ]


def _files(rng: random.Random) -> list[dict]:
    contents = [
        b"",
        b"Title",
        b"Title\r\n\r\n",
        b'Title\n""\n \nlast',
        b"Title\ncaf\xc3\xa9\nstray \xe9\n",
    ]
    for _ in range(14):
        headers = rng.sample(
            [*STANDARD_COLUMNS, "Note", "title", "a.b `c`"], rng.randint(2, 12)
        )
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
        )
        writer.writerow(headers)
        for _ in range(rng.randint(1, 40)):
            fields = [
                *[
                    _random_text(rng, STANDARD_COLUMNS.get(header))
                    for header in headers
                ],
                "surplus",
            ]
            writer.writerow(fields[: rng.choice([-1] * 9 + [0, 1, None])])
        contents.append(
            buffer.getvalue().encode(
                rng.choice(["utf-8", "utf-8-sig", "latin-1"]), "replace"
            )
        )
    return [
        {
            "file_id": file_id,
            "file_name": f"file {file_id}+[a]%20.csv",
            "file_bytes": content,
        }
        for file_id, content in enumerate(contents)
    ]


def _listings(rng: random.Random) -> list[dict]:
    def random_price() -> float | None:
        edge_case_price = rng.choice([-1.0, -0.0, 0.0, 0.01, 9999.99, 10000.0, 1e6])
        return (
            edge_case_price
            if rng.random() < 0.08
            else rng.choice([100.0, _random_number(rng, 50, 400)])
        )

    return [
        {
            "listing_id": listing_id,
            "title": rng.choice(_TITLES),
            "detail": rng.choice(_FREE_TEXT_VALUES),
            "additional_details": rng.choice(_FREE_TEXT_VALUES),
            "listing_date": rng.choice(
                [datetime(1900, 1, 1), datetime(2023, 9, 30), datetime(2023, 10, 1)]
            ),
            "regular_price": random_price(),
            "desert_price": rng.choice([None, None, random_price()]),
            "offer_price": random_price(),
            "review_rating": rng.choice(["No reviews", "no reviews", "4.5 (2)"]),
            "number_of_beds": rng.choice([0.0, 1.0, 2.0, math.nan, float(listing_id)]),
            "luxe_name": rng.choice([None, None, "", "Grand"]),
            "distance": rng.choice(["Unknown", "Unknown ", "3 miles"]),
            "desert_name": rng.choice(_TITLES),
            "rating": rng.choice([0.0, 4.5, 4.85, 48.0, math.inf]),
        }
        for listing_id in range(500)
    ]


def _generate_requests(rng: random.Random) -> list[dict]:
    rows = [
        {
            "request_id": request_id,
            "beds": pa.scalar(rng.choice([None, -1, 1, 2, 900]), pa.int32()),
            "rating": _random_number(rng, -1, 60),
            "property_type": rng.choice(
                [None, "", "house", "House", "cabin", "other", "yurt"]
            ),
            "is_desert": rng.choice([None, True, False]),
            "is_luxe": rng.choice([None, True, False]),
        }
        for request_id in range(200)
    ]
    return rows + rng.choices(rows, k=50)
