"""Tests for column expressions against hand-computed values."""

import math
import statistics

import pytest
from pyspark.sql import functions as F

from ledgerloft.functions import dates, metrics, numbers, parsing, text, times
from ledgerloft.functions.moments import Summary
from ledgerloft.listings.training_set import property_type
from tests.support import ts, create_df

CASES = {
    numbers.finite: (
        "double",
        {1.5: 1.5, math.nan: None, math.inf: None, -math.inf: None, None: None},
    ),
    numbers.finite_or_zero: (
        "double",
        {-2.0: -2.0, math.nan: 0.0, math.inf: 0.0, None: 0.0},
    ),
    numbers.nan_to_null: ("double", {math.inf: math.inf, math.nan: None, None: None}),
    numbers.round_to_cents: ("double", {0.125: 0.12, 0.375: 0.38, 139.004: 139.0}),
    parsing.marker_to_null: (
        "string",
        {"": None, "#N/A N/A": None, "NA ": "NA ", "none": "none"},
    ),
    parsing.parse_dollars: (
        "string",
        {
            "$1,234.50": 1234.5,
            " $ 7 ": 7.0,
            "$-1": -1.0,
            "$": None,
            "1e3": None,
            "5\n": None,
            "٣": None,
        },
    ),
    parsing.parse_first_number: (
        "string",
        {
            "2 queen beds, 1 sofa": 2.0,
            "1.5 beds": 1.0,
            "Studio": None,
            "２ beds": None,
            None: None,
        },
    ),
    dates.parse_time: (
        "string",
        {
            "2023-06-11": ts("2023-06-11"),
            "06/11/2024": ts("2024-06-11"),
            "2024-03-10 02:30:00": ts("2024-03-10 02:30"),
            **dict.fromkeys(
                [
                    "2024-02-30",
                    "31/07/2024",
                    "2024-6-1",
                    "0000-01-01",
                    "Jun 11 - 15",
                    "now",
                ]
            ),
        },
    ),
    text.lower_ascii: ("string", {"CAFÉ İ": "cafÉ İ"}),
    times.is_weekend: (
        "timestamp_ntz",
        {
            ts("2024-01-05 23:59"): 0,
            ts("2024-01-06"): 1,
            ts("2024-01-07"): 1,
            ts("2024-01-08"): 0,
            None: 0,
        },
    ),
    times.is_business_hour: (
        "timestamp_ntz",
        {
            ts("2024-01-06 08:59"): 0,
            ts("2024-01-06 09:00"): 1,
            ts("2024-01-06 17:59:59"): 1,
            None: 0,
        },
    ),
    times.epoch_micros: (
        "timestamp_ntz",
        {
            ts("1969-12-31 23:59:59.999999"): -1,
            ts("2024-03-10 02:30"): 1_710_037_800_000_000,
        },
    ),
    property_type: (
        "string",
        {
            "house with cabin": "cabin",
            "Treehouse": "house",
            "Cabin": "other",
            "village loft": "villa",
            None: "other",
        },
    ),
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_scalar_functions(spark, function):
    dtype, expected = CASES[function]
    df = create_df(spark, f"value {dtype}", [(value,) for value in expected])
    assert [
        actual for (actual,) in df.select(function(F.col("value"))).collect()
    ] == list(expected.values())


def test_whole_days_counts_full_days_regardless_of_dst(spark):
    intervals = [
        (ts("2024-01-01 23:00"), ts("2024-01-03 01:00")),
        (ts("2024-01-01 12:00"), ts("2024-01-02 11:59:59.999999")),
        (ts("2024-03-09 12:00"), ts("2024-03-10 12:00")),
        (ts("2024-03-09 02:45"), ts("2024-03-10 02:30")),
    ]
    df = create_df(spark, "a timestamp_ntz, b timestamp_ntz", intervals)
    assert [days for (days,) in df.select(times.whole_days(df.a, df.b)).collect()] == [
        1,
        0,
        1,
        0,
    ]


@pytest.mark.parametrize(
    ("labels", "predictions", "expected"),
    [
        ([1, 2, 3], [1, 2, 4], (1 / 3, 1 / 3, 0.5)),
        ([2, 2], [2, 2], (0, 0, 1)),
        ([2, 2], [2, 4], (2, 1, 0)),
    ],
)
def test_regression_metrics(spark, labels, predictions, expected):
    df = create_df(spark, "y double, p double", zip(labels, predictions, strict=True))
    functions = (
        metrics.mean_squared_error,
        metrics.mean_absolute_error,
        metrics.r_squared,
    )
    actual = df.agg(*[function(df.y, df.p) for function in functions]).first()
    assert tuple(actual) == pytest.approx(expected)


def compute_merged_statistics(spark, rows):
    df = create_df(spark, "part int, value double", rows).repartition(3)
    partials_df = df.groupBy("part").agg(
        Summary.of(F.col("value")).pack().alias("summary")
    )
    merged = Summary.unpack("summary").merge()
    return tuple(partials_df.agg(merged.count, merged.mean, merged.sample_std).first())


def test_merged_summaries_are_numerically_stable_for_large_values(spark):
    amounts = [1e9 + i % 7 * 0.25 + i % 3 for i in range(100)]
    actual = compute_merged_statistics(
        spark, [(i % 7, amount) for i, amount in enumerate(amounts)]
    )
    assert actual == pytest.approx(
        (100, statistics.mean(amounts), statistics.stdev(amounts)), rel=1e-5
    )


@pytest.mark.parametrize(
    ("parts", "expected"),
    [
        ([(i % 5, 9.99) for i in range(37)] + [(9, None)], (37, 9.99, 0.0)),
        ([(1, 4.0), (2, None)], (1, 4.0, None)),
        ([(1, None)], (0, None, None)),
    ],
)
def test_merged_summaries_are_exact_for_constant_or_null_values(spark, parts, expected):
    assert compute_merged_statistics(spark, parts) == expected
