"""Tests for the generic operators against simple reference implementations."""

import math
import random
import statistics
from collections import Counter
from datetime import timedelta
from fractions import Fraction
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerloft.errors import NothingSavedError
from ledgerloft.functions.moments import Summary
from ledgerloft.operators import clustering, holdout
from ledgerloft.operators.binning import with_bin
from ledgerloft.operators.ordering import exact_median
from ledgerloft.operators.scaling import Scaler
from ledgerloft.operators.skew import hot_key_condition, join_lookup
from ledgerloft.operators.slicing import SLICE_COLUMN, slice_groups
from ledgerloft.operators.trailing import with_trailing_summaries
from tests.compare import assert_same_rows
from tests.support import ts, create_df, get_physical_plan, values


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with two hot keys, one of them null. About half the rows share one time value."""
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot", None, f"key {rng.randrange(200)}"]),
            rng.choice([5, 5, None, rng.randrange(50)]),
            row_id,
            rng.randrange(100),
        )
        for row_id in range(3000)
    ]
    return create_df(spark, "key string, time int, id long, value long", rows)


def test_sliced_windows_match_native_windows(skewed, as_if_large):
    def build_window_columns(window):
        return {
            "previous": F.lag("value", 3).over(window),
            "next": F.lead("value", 2).over(window),
            "recent": F.sum("value").over(window.rowsBetween(-40, 0)),
        }

    native_window = Window.partitionBy("key").orderBy("time", "id")
    running_columns = {
        "total": F.sum("value").over(native_window),
        "record": F.max("id").over(native_window),
    }
    slices = slice_groups(skewed, ["key"], ["time", "id"], reach=40)
    actual = slices.with_columns(
        build_window_columns(slices.window), before=40, after=2
    )
    actual = slices.with_running(
        actual, sums={"total": F.col("value")}, highest={"record": F.col("id")}
    )
    assert_same_rows(
        actual.drop(SLICE_COLUMN),
        skewed.withColumns(build_window_columns(native_window) | running_columns),
    )


def test_hot_key_slices_stay_small_despite_tied_times(skewed, as_if_large):
    slices = slice_groups(skewed, ["key"], ["time", "id"])
    sizes = (
        slices.rows.withColumn("last", slices.is_last)
        .groupBy("key", SLICE_COLUMN, "last")
        .count()
        .collect()
    )
    assert max(row["count"] for row in sizes) < 250
    assert Counter(row.key for row in sizes if row.last) == Counter(
        {row.key for row in sizes}
    )


def test_slices_reject_lookback_beyond_guaranteed_size(skewed):
    with pytest.raises(ValueError, match="at most"):
        slice_groups(skewed, ["key"], ["id"]).with_columns({}, before=1000)


def test_hot_key_condition_matches_only_hot_keys(skewed, as_if_large):
    assert set(values(skewed.filter(hot_key_condition(skewed, ["key"])), "key")) == {
        "hot",
        None,
    }
    assert hot_key_condition(skewed, ["id"]) is None


@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join(spark, skewed, as_if_large, how, match_nulls):
    lookup = create_df(
        spark,
        "other string, label int",
        [("hot", 1), (None, 2), ("key 7", 3), ("absent", 4)],
    )
    join_condition = (
        F.col("key").eqNullSafe(F.col("other"))
        if match_nulls
        else F.col("key") == F.col("other")
    )
    actual = join_lookup(skewed, lookup.toDF("key", "label"), ["key"], how, match_nulls)
    assert "BroadcastHashJoin" in get_physical_plan(actual)
    assert_same_rows(actual, skewed.join(lookup, join_condition, how).drop("other"))


@pytest.mark.parametrize("boundaries", [[3], [1, 3, 3, 8], [0, 1, 2, 3, 4, 5, 6]])
def test_bin_index_counts_boundaries_at_or_below_value(spark, boundaries):
    actual = with_bin(
        spark.range(-1, 10), "bin", F.col("id"), F.lit(boundaries), len(boundaries)
    )
    assert_same_rows(
        actual,
        [(value, sum(edge <= value for edge in boundaries)) for value in range(-1, 10)],
    )


def test_filter_on_bin_does_not_duplicate_search_expression(spark):
    binned = with_bin(
        spark.range(10), "bin", F.col("id"), F.sequence(F.lit(1), F.lit(100)), 100
    )
    assert (
        get_physical_plan(binned.filter("bin > 3")).count("element_at")
        == get_physical_plan(binned).count("element_at")
        > 0
    )


def test_median_is_exact(spark, as_if_large):
    large_group = random.Random(2).choices(range(900), k=2000)
    groups = {
        "one": [4],
        "even": [1, 2, 7, 9],
        "tied": [1, 5, 5, 9],
        "large": large_group,
    }
    counts = [
        (name, value, count)
        for name in groups
        for value, count in Counter(groups[name]).items()
    ]
    df = create_df(spark, "name string, value double, size long", counts)
    expected = [
        (name, float(statistics.median(numbers))) for name, numbers in groups.items()
    ]
    assert_same_rows(exact_median(df, ["name"], "value", "size", "median"), expected)


def test_trailing_summaries_match_brute_force_for_low_and_high_volume_keys(spark):
    rng = random.Random(3)

    def generate_timestamp():
        micros = rng.choice(
            [-1, 0, 1, 59_999_999, 60_000_000, rng.randrange(86_400_000_000)]
        )
        return ts("1969-12-28") + timedelta(days=rng.randrange(9), microseconds=micros)

    keys = ["quiet"] * 20 + ["busy"] * 300
    rows = [
        (key, generate_timestamp(), rng.choice([None, rng.random()])) for key in keys
    ]
    expected = []
    for key, end, _ in rows:
        window_values = [
            x
            for k, t, x in rows
            if k == key and end - timedelta(days=3) < t <= end and x is not None
        ]
        stddev = statistics.stdev(window_values) if len(window_values) > 1 else None
        expected.append(
            (key, end, len(window_values), max(window_values, default=None), stddev)
        )
    df = create_df(spark, "key string, time timestamp_ntz, value double", rows)
    actual = with_trailing_summaries(
        df, "key", "time", "value", {"recent": 3}, busy_rows=50
    )
    columns = ["recent.count", "recent.high", Summary.unpack("recent").sample_std]
    assert_same_rows(actual.select("key", "time", *columns), expected)


def held_out(df, **options):
    return set(
        values(holdout.with_split(df, "id", **options).filter("split = 'test'"), "id")
    )


@pytest.mark.parametrize("size", [0, 1, 5, 6, 1003])
def test_holdout_size_is_one_fifth_rounded_up(spark, size):
    assert len(held_out(spark.range(size))) == math.ceil(size / 5)


def test_split_depends_on_seed_but_not_row_order_or_id_magnitude(spark):
    test_ids = held_out(spark.range(2000))
    assert test_ids == held_out(spark.range(1999, -1, -1, 3))
    assert test_ids != held_out(spark.range(2000), seed=1)
    assert 160 < sum(row_id < 1000 for row_id in test_ids) < 240


def test_multi_pass_histogram_refinement_produces_same_split(spark):
    df = spark.range(3000).select(F.col("id").cast("string"))
    expected = held_out(df, share=Fraction(1, 3))
    with mock.patch.multiple(holdout, _HISTOGRAM_BITS=2, _SORTABLE_KEYS=3):
        assert held_out(df, share=Fraction(1, 3)) == expected


def test_fold_sizes_are_balanced(spark):
    assert Counter(values(holdout.with_folds(spark.range(100), "id", 3), "fold")) == {
        1: 34,
        2: 33,
        3: 33,
    }


def test_scaler_uses_population_stddev_and_supports_save_load_and_inverse(
    spark, tmp_path
):
    df = create_df(
        spark, "name string, x long, same double", [("a", 1, 0.1 + 0.2), ("b", 3, 0.3)]
    )
    with pytest.raises(NothingSavedError):
        Scaler.load(spark, str(tmp_path))
    Scaler.fit(df).save(spark, str(tmp_path))
    scaler = Scaler.load(spark, str(tmp_path))
    assert_same_rows(scaler.transform(df), [("a", -1.0, 0.0), ("b", 1.0, 0.0)])
    assert_same_rows(
        scaler.restore(scaler.transform(df)), [("a", 1.0, 0.3), ("b", 3.0, 0.3)]
    )


def test_scaler_fitted_on_empty_input_leaves_values_unchanged(spark):
    assert values(Scaler.fit(spark.range(0)).transform(spark.range(3)), "id") == [
        0.0,
        1.0,
        2.0,
    ]


def compute_cluster_members(spark, points, num_clusters):
    clustered_df = clustering.with_clusters(
        create_df(spark, "x double, y double", points), ["x", "y"], num_clusters
    )
    actual = np.array(clustered_df.collect())
    labels = actual[:, 2].astype(int)
    centroids = np.array(
        [actual[labels == label, :2].mean(axis=0) for label in range(labels.max() + 1)]
    )
    squared_distances = ((actual[:, None, :2] - centroids) ** 2).sum(axis=2)
    assert actual[:, 3] == pytest.approx(
        squared_distances[np.arange(len(actual)), labels]
    )
    assert np.mean(squared_distances.argmin(axis=1) == labels) >= 0.99
    return set(labels)


def test_one_cluster_per_distinct_point_when_fewer_than_k(spark):
    assert compute_cluster_members(
        spark, [(0.0, 0.0)] * 50 + [(1.0, 0.0), (5.0, 5.0)], 8
    ) == {0, 1, 2}


def test_empty_clusters_from_poor_initialization_are_reseeded(spark):
    points = [(float(x * x), 0.0) for x in range(8)]
    with mock.patch.object(
        clustering,
        "_fit_centres",
        return_value=[[0.0, 0.0], [900.0, 0.0], [999.0, 0.0]],
    ):
        assert compute_cluster_members(spark, points, 3) == {0, 1, 2}
