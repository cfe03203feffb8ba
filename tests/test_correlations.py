"""Compare tiled correlations and graph algorithms with brute force, using small blocks to force many tiles."""

import datetime as dt
import random
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.comparing import (
    assert_same_rows,
    run_sql_definition,
    compute_return_vectors,
    run_sql,
)
from tests.markets import make_archive_rows, weekdays, write_market_tables
from wickworks.operators import correlations, graphs, similarity
from wickworks.operators.similarity import Hashing, find_similar_pairs
from wickworks.operators.tiles import Tile
from wickworks.plans.inputs import MarketData
from wickworks.plans.relations import correlation_spanning_tree, similar_stock_pairs
from wickworks.plans.sql import load_sql
from wickworks.session import create_literal_df


def reference_spanning_forest(edges) -> set[tuple]:
    """Return the maximum spanning forest of ``(a, b, weight)`` edges using Kruskal's algorithm."""
    components, forest_edges = {}, set()
    for a, b, _ in sorted(
        edges, key=lambda edge: (-round(edge[2], 9), edge[0], edge[1])
    ):
        if b not in components.get(a, {a}):
            merged = components.get(a, {a}) | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))
            forest_edges.add((a, b))
    return forest_edges


def reference_similar_pairs(data_dir: str) -> dict[tuple, float]:
    vectors = compute_return_vectors(data_dir)
    cosines = (vectors @ vectors.T).rename_axis(columns="other").stack()
    return {
        (a, b): cosine
        for (a, b), cosine in cosines.items()
        if a < b and round(cosine, 9) >= 0.85
    }


def test_peers_and_groups_are_independent_of_tiling(spark, awkward):
    market = MarketData(spark, awkward)
    peers_df = correlations.correlated_peers(
        market.archive_days, market.stocks, block_size=2
    )
    groups_df = correlations.correlation_groups(
        market.archive_days, market.stocks, block_size=3, edges_per_task=2
    )
    assert_same_rows(peers_df, run_sql(awkward, load_sql("correlated_peers")))
    assert_same_rows(groups_df, run_sql(awkward, load_sql("correlation_groups")))


@pytest.mark.parametrize(
    "market, tiled", [("sample", False), ("awkward", False), ("awkward", True)]
)
def test_spanning_tree_matches_kruskal(spark, request, market, tiled):
    market_data = MarketData(spark, request.getfixturevalue(market))
    if tiled:
        limits = {"block_size": 3, "edges_per_task": 2}
        tree_df = correlations.build_correlation_spanning_tree(
            market_data.archive_days, market_data.stocks, **limits
        )
    else:
        tree_df = correlation_spanning_tree(spark, market_data.data_dir)
    pairs = (
        run_sql_definition(market_data.data_dir, "stock_correlations")
        .query("symbol < peer")
        .set_index(["symbol", "peer"])
    )
    expected = reference_spanning_forest(
        [
            (*endpoints, correlation)
            for endpoints, correlation in pairs.correlation.items()
        ]
    )
    edges = tree_df.collect()
    assert sorted((edge.symbol_a, edge.symbol_b) for edge in edges) == sorted(expected)
    for edge in edges:
        assert edge.correlation == pytest.approx(
            pairs.correlation[edge.symbol_a, edge.symbol_b], abs=1e-12
        )


def test_forest_exceeding_task_limit_is_contracted_with_joins(spark):
    rng = random.Random(6)
    endpoints = {tuple(sorted(rng.sample(range(120), 2))) for _ in range(200)} | {
        (0, neighbor) for neighbor in range(1, 50)
    }
    edges = [
        (f"N{a:03}", f"N{b:03}", rng.choice([-0.5, 0.0, 0.25, 0.5]))
        for a, b in endpoints
    ]
    edges_df = create_literal_df(
        spark,
        [("all", *edge) for edge in edges],
        "group string, a string, b string, weight double",
    )
    forest_df = graphs.maximum_spanning_forest(edges_df, edges_per_task=5)
    assert sorted((edge.a, edge.b) for edge in forest_df.collect()) == sorted(
        reference_spanning_forest(edges)
    )


def test_long_and_merging_chains_resolve_to_terminal_nodes(spark):
    edges = [(node, node + 1) for node in range(100)] + [
        (100, None),
        (-1, 98),
        (-2, None),
    ]
    resolved_df = graphs.resolve_chain_ends(
        create_literal_df(spark, edges, "node int, next int")
    )
    assert sorted(map(tuple, resolved_df.collect())) == [
        (-2, -2, 0),
        (-1, 100, 3),
        *[(n, 100, 100 - n) for n in range(101)],
    ]


def test_lsh_search_matches_brute_force(spark, data_dir):
    actual = {
        (pair.symbol_a, pair.symbol_b): pair.similarity
        for pair in similar_stock_pairs(spark, data_dir).collect()
    }
    assert actual and actual == pytest.approx(
        reference_similar_pairs(data_dir), abs=1e-12
    )


def test_lsh_has_high_recall_and_no_false_positives(spark, tmp_path):
    rng = np.random.default_rng(8)
    dates = weekdays(dt.date(2023, 1, 2), dt.date(2023, 6, 30))
    cluster_returns = np.repeat(rng.normal(0, 0.02, (len(dates), 100)), 3, axis=1)
    returns = pd.DataFrame(
        cluster_returns + rng.normal(0, 0.0078, cluster_returns.shape), dates
    ).add_prefix("S")
    data_dir = write_market_tables(
        tmp_path, daily_bars=make_archive_rows(100 * (1 + returns).cumprod())
    )
    hashing = Hashing.for_recall(bits=10, threshold=0.85, miss_rate=0.01)
    pairs = find_similar_pairs(
        MarketData(spark, data_dir).archive_days, block_size=4, hashing=hashing
    ).collect()
    expected = reference_similar_pairs(data_dir)
    assert len(expected) > 200 and len(pairs) >= 0.97 * len(expected)
    assert [pair.similarity for pair in pairs] == pytest.approx(
        [expected.pop(pair[:2]) for pair in pairs]
    )
    actual, expected = {
        pair[:2] for pair in similar_stock_pairs(spark, data_dir).collect()
    }, reference_similar_pairs(data_dir)
    assert actual <= set(expected) and len(actual) >= 0.97 * len(expected)


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_prim_uses_bounded_memory_on_full_tile():
    values = np.random.default_rng(3).normal(size=(2000, 500))
    nodes = np.arange(2000)
    tile = Tile(
        nodes.astype(str), np.arange(500), values, nodes[::2], nodes[1::2], False
    )
    (parents, weights, degrees), peak_bytes = measure_peak_memory(
        lambda: correlations._prim_spanning_forest(tile, -1.0)
    )
    children = np.flatnonzero(parents != nodes)
    assert len(children) == 1999 and set(degrees) == {1000}
    assert weights[children] == pytest.approx(
        np.corrcoef(values)[children, parents[children]], abs=1e-12
    )
    assert peak_bytes < 40 * 2**20


def test_kruskal_does_not_materialize_edges_as_python_objects():
    a, b = (
        np.char.add("N", endpoints.astype(str)) for endpoints in np.triu_indices(400, 1)
    )
    weights = np.random.default_rng(4).integers(0, 50, len(a)) / 50
    edges = pa.table({"a": a, "b": b, "u": a, "v": b, "weight": weights})
    forest, peak_bytes = measure_peak_memory(lambda: graphs._kruskal(edges).to_pydict())
    assert set(zip(forest["a"], forest["b"])) == reference_spanning_forest(
        zip(a.tolist(), b.tolist(), weights.tolist())
    )
    assert len(set(forest["root"])) == 1 and peak_bytes < 2 * 2**20


def test_full_series_are_shuffled_only_to_first_shared_bucket(
    spark, tmp_path, monkeypatch
):
    rng = np.random.default_rng(9)
    dates = weekdays(dt.date(2023, 1, 2), dt.date(2023, 6, 30))
    returns = pd.DataFrame(rng.normal(0, 0.02, (len(dates), 60)), dates).add_prefix("S")
    # An outlier return makes the quantized series less precise.
    returns.iloc[50, 0] = 3.0
    returns["TWIN"] = returns["S0"] + rng.normal(0, 0.1, len(dates))
    data_dir = write_market_tables(
        tmp_path, daily_bars=make_archive_rows(100 * (1 + returns).cumprod())
    )
    original_map_tiles = similarity.map_tiles
    shuffled_symbols = []

    def spy_map_tiles(series_df, *args):
        if dict(series_df.dtypes)["points"] != "binary":
            shuffled_symbols.extend(
                row.symbol for row in series_df.select("symbol").collect()
            )
        return original_map_tiles(series_df, *args)

    monkeypatch.setattr(similarity, "map_tiles", spy_map_tiles)
    ((pair, cosine),) = reference_similar_pairs(data_dir).items()
    actual = find_similar_pairs(
        MarketData(spark, data_dir).archive_days, threshold=round(cosine, 9)
    ).collect()
    assert list(map(tuple, actual)) == [(*pair, pytest.approx(cosine, abs=1e-12))]
    assert sorted(shuffled_symbols) == list(pair)
