"""Tests comparing the grid-based nearest-neighbor search for listings with a brute-force search."""

from unittest import mock

import numpy as np
import pytest

from ledgerloft.listings.training_set import training_set
from ledgerloft.models import comparables
from ledgerloft.models.comparables import comparable_listings
from ledgerloft.plans import prices
from ledgerloft.plans.listings import read_listings
from tests.support import create_df


def test_nearest_listings_match_brute_force_search(spark, data_dir):
    pdf = (
        training_set(read_listings(spark, data_dir)).toPandas().set_index("listing_id")
    )
    one_hot = [
        pdf.property_type == property_type
        for property_type in sorted(set(pdf.property_type))
    ]
    features = np.column_stack(
        [pdf[["number_of_beds", "rating", "is_desert", "is_luxe"]], *one_hot]
    )
    requests = (
        prices.align_price_requests(spark, data_dir).dropna(subset="features").collect()
    )
    actual = (
        prices.comparable_listings(spark, data_dir)
        .orderBy("comparable_rank")
        .toPandas()
    )
    neighbors_by_request = dict(list(actual.groupby("request_id")))
    assert len(neighbors_by_request) == len(requests)
    for request in requests:
        neighbors = neighbors_by_request[request.request_id]
        distances = np.linalg.norm(
            (features - request.features) / features.std(axis=0), axis=1
        )
        indices = pdf.index.get_indexer(neighbors.listing_id)
        assert (
            list(neighbors.comparable_rank) == [1, 2, 3, 4, 5]
            and neighbors.listing_id.is_unique
        )
        assert list(neighbors.feature_distance) == pytest.approx(
            np.sort(distances)[:5], abs=1e-9
        )
        assert list(neighbors.feature_distance) == pytest.approx(
            distances[indices], abs=1e-9
        )
        assert list(neighbors.final_price) == list(pdf.final_price.iloc[indices])


@pytest.mark.parametrize("size", [0, 2])
def test_returns_all_listings_when_fewer_than_k_exist(spark, odd_dir, size):
    listings = read_listings(spark, odd_dir)
    ids = [row.listing_id for row in training_set(listings).take(size)]
    subset_df = listings.where(listings.listing_id.isin(ids))
    actual = comparable_listings(subset_df, prices.read_requests(spark, odd_dir))
    assert (
        actual.count()
        == size * prices.align_price_requests(spark, odd_dir).dropna().count()
    )


def assert_pruned_search_is_exact(spark, beds, ratings):
    """Assert that the pruned search is exact for in-range, out-of-range and unseen-type requests."""
    is_cabin = np.arange(len(beds)) % 4 == 0
    rows = zip(
        range(len(beds)),
        np.where(is_cabin, "cabin", "house"),
        beds,
        ratings,
        strict=True,
    )
    listings = create_df(
        spark,
        "listing_id long, title string, number_of_beds double, rating double",
        rows,
    )
    listings = listings.selectExpr(
        "*",
        "100d AS regular_price",
        "double(NULL) AS desert_price",
        "string(NULL) AS luxe_name",
    )
    request_rows = [
        (0, 3, 4.5, "house", False),
        (1, 3, 4.5, "yurt", False),
        (2, 2, 4.0, "cabin", True),
        (3, 999, 4.5, "house", False),
        (4, -1, -1.0, "yurt", True),
    ]
    schema = "request_id long, beds int, rating double, property_type string, is_luxe boolean"
    requests = create_df(spark, schema, request_rows)
    with mock.patch.object(
        comparables, "top_per_key", wraps=comparables.top_per_key
    ) as ranking_spy:
        actual = (
            comparable_listings(listings, requests)
            .orderBy("comparable_rank")
            .toPandas()
        )
    features = np.column_stack(
        [beds, ratings, np.zeros(len(beds)), is_cabin, ~is_cabin]
    )
    scales = np.where(features.std(axis=0) > 0, features.std(axis=0), 1)
    for request_id, bed_count, rating, property_type, is_luxe in request_rows:
        neighbors = actual[actual.request_id == request_id]
        query_vector = [
            bed_count,
            rating,
            is_luxe,
            property_type == "cabin",
            property_type == "house",
        ]
        distances = np.linalg.norm((features - query_vector) / scales, axis=1)
        assert list(neighbors.listing_id) == list(
            np.argsort(distances, kind="stable")[:5]
        )
        assert list(neighbors.feature_distance) == pytest.approx(
            np.sort(distances)[:5], abs=1e-9
        )
    assert ranking_spy.call_args.args[0].count() <= 400 * len(request_rows)


@pytest.mark.parametrize("size", [4_000, 40_000])
def test_candidate_count_is_bounded_as_listings_grow(spark, size):
    rng = np.random.default_rng(0)
    assert_pruned_search_is_exact(
        spark, rng.uniform(1, 8, size), rng.uniform(1, 5, size)
    )


def test_candidate_count_is_bounded_when_outlier_skews_scaling(spark, as_if_large):
    ratings = np.append(np.random.default_rng(0).uniform(4, 5, 8_000), 5_000)
    assert_pruned_search_is_exact(spark, np.full(len(ratings), 3.0), ratings)
