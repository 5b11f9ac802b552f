"""Tests for connected components against a pure Python reference implementation."""

import random
from unittest import mock

from ledgerloft.llm import components
from tests.llm.corpus import reference_connected_components
from tests.support import create_df

EDGES_SCHEMA = "a long, b long"


def test_converges_quickly_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(400)] + [
        (2000, n) for n in range(1000, 3000) if n != 2000
    ]
    edges += [tuple(rng.sample(range(-500, 0), 2)) for _ in range(250)] * 2
    edges_df = create_df(
        spark, EDGES_SCHEMA, [*edges, (None, 5), (9000, None), (9001, 9001)]
    )
    with mock.patch.object(
        components, "materialize", wraps=components.materialize
    ) as materialize_spy:
        assert dict(
            components.connected_components(edges_df).collect()
        ) == reference_connected_components(edges)
    assert materialize_spy.call_count < 50


def test_empty_input_returns_no_rows(spark):
    assert (
        components.connected_components(create_df(spark, EDGES_SCHEMA, [])).collect()
        == []
    )
