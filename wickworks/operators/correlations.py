"""Pairwise return correlations between stocks in the same industry.

The Pearson correlation of two stocks is computed over the dates on which both have a return. It is defined
only if there are enough overlapping dates and neither series is constant on them. Correlations are
compared at nine decimal places, with ties broken by ascending symbol.
"""

from collections import namedtuple
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, row_number, size, unix_date

from wickworks.operators import graphs
from wickworks.operators.bars import daily_returns, with_industry
from wickworks.operators.joins import with_group_aggregates
from wickworks.operators.per_symbol import Arrays
from wickworks.operators.tiles import (
    BLOCK_SIZE,
    Tile,
    collect_series,
    map_tiles,
    make_row_slices,
)
from wickworks.session import materialize

MIN_DATES = 60
DECIMALS = 9

# A subset of a tile's rows. All three matrices hold 0 where a symbol has no return.
_Side = namedtuple("_Side", "rows centred squared present")


def build_industry_series(days: DataFrame, stocks: DataFrame) -> DataFrame:
    """Materialize the return series of known stocks that have at least ``MIN_DATES`` returns."""
    series = collect_series(
        daily_returns(days), ["symbol"], unix_date("date"), "daily_return"
    )
    return materialize(
        with_industry(series.filter(size("points") >= MIN_DATES), stocks)
    )


def correlated_peers(
    days: DataFrame, stocks: DataFrame, count: int = 5, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each stock's ``count`` most correlated peers in its industry."""

    def find_top_peers_in_tile(tile: Tile) -> Iterator[Arrays]:
        for sources, targets, correlation, date_counts in tile.directions(
            *_correlate_tile(tile)
        ):
            strength = np.round(correlation, DECIMALS)
            # Symbols are already sorted, so a stable sort breaks ties by symbol. NaN sorts last.
            top_indices = np.argsort(-strength, axis=1, kind="stable")[:, :count]
            rows, ranks = np.nonzero(
                ~np.isnan(np.take_along_axis(strength, top_indices, axis=1))
            )
            peers = top_indices[rows, ranks]
            yield {
                "symbol": tile.symbols[sources[rows]],
                "peer": tile.symbols[targets[peers]],
                "strength": strength[rows, peers],
                "correlation": correlation[rows, peers],
                "date_count": date_counts[rows, peers],
            }

    schema = "symbol string, peer string, strength double, correlation double, date_count int"
    candidates = map_tiles(
        build_industry_series(days, stocks),
        ["industry"],
        find_top_peers_in_tile,
        schema,
        block_size,
    )
    rank_window = Window.partitionBy("symbol").orderBy(desc("strength"), "peer")
    return (
        candidates.withColumn("peer_rank", row_number().over(rank_window))
        .filter(col("peer_rank") <= count)
        .select("symbol", "peer_rank", "peer", "industry", "correlation", "date_count")
    )


def build_correlation_spanning_tree(
    days: DataFrame,
    stocks: DataFrame,
    block_size: int = BLOCK_SIZE,
    edges_per_task: int = graphs.EDGES_PER_TASK,
) -> DataFrame:
    """Return the edges of the maximum spanning forest of each industry's correlation graph."""
    edges = _extract_edges(
        _build_tile_forests(build_industry_series(days, stocks), -1.0, block_size)
    )
    return graphs.maximum_spanning_forest(edges, edges_per_task).selectExpr(
        "a as symbol_a", "b as symbol_b", "group as industry", "correlation"
    )


def correlation_groups(
    days: DataFrame,
    stocks: DataFrame,
    threshold: float = 0.8,
    block_size: int = BLOCK_SIZE,
    edges_per_task: int = graphs.EDGES_PER_TASK,
) -> DataFrame:
    """Group traded stocks into connected components, linking pairs with a correlation of at least ``threshold``."""
    forests = materialize(
        _build_tile_forests(build_industry_series(days, stocks), threshold, block_size)
    )
    roots = graphs.connected_components(_extract_edges(forests), edges_per_task).toDF(
        "symbol", "root"
    )
    link_counts = forests.groupBy("symbol").agg(F.sum("link_count").alias("link_count"))
    members = (
        with_industry(days.select("symbol").distinct(), stocks)
        .join(roots, "symbol", "left")
        .join(link_counts, "symbol", "left")
        .withColumns(
            {
                "root": coalesce("root", "symbol"),
                "link_count": coalesce("link_count", lit(0)),
            }
        )
    )
    aggregates = F.min("symbol").alias("group_symbol"), F.count("*").alias("group_size")
    return with_group_aggregates(members, ["root"], *aggregates).select(
        "symbol", "industry", "group_symbol", "group_size", "link_count"
    )


def _build_tile_forests(
    series: DataFrame, threshold: float, block_size: int
) -> DataFrame:
    """Return, per tile and symbol, the link count and the parent edge in the tile's maximum spanning forest.

    An edge that closes a cycle of stronger edges within a tile also does so in the full industry graph, so one
    row per tile and symbol preserves every edge needed for the industry's forest and connected components.
    """

    def reduce_tile(tile: Tile) -> Iterator[Arrays]:
        parents, correlation, link_counts = _prim_spanning_forest(tile, threshold)
        yield {
            "symbol": tile.symbols,
            "parent": tile.symbols[parents],
            "weight": np.round(correlation, DECIMALS),
            "correlation": correlation,
            "link_count": link_counts,
        }

    schema = "symbol string, parent string, weight double, correlation double, link_count bigint"
    return map_tiles(series, ["industry"], reduce_tile, schema, block_size)


def _extract_edges(forests: DataFrame) -> DataFrame:
    return forests.filter("symbol != parent").selectExpr(
        "industry as group",
        "least(symbol, parent) as a",
        "greatest(symbol, parent) as b",
        "weight",
        "correlation",
    )


def _prim_spanning_forest(
    tile: Tile, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build the tile's maximum spanning forest with Prim's algorithm.

    Return each node's parent, its correlation with that parent, and its link count. A root is its own parent.
    A node's correlations are a row or a column of the left-by-right matrix, so the full pairwise matrix of
    the tile's symbols is not needed.
    """
    node_count, neighbours = len(tile.symbols), {}
    for sources, targets, rows in tile.directions(_correlate_tile(tile)[0]):
        neighbours |= {
            node: (targets, row) for node, row in zip(sources, rows, strict=True)
        }
    unreachable = np.iinfo(np.int64).max - 1
    visited = np.iinfo(np.int64).max
    parents = np.arange(node_count)
    min_cost = np.full(node_count, unreachable)
    parent_correlation = np.full(node_count, np.nan)
    link_counts = np.zeros(node_count, np.int64)
    for _ in range(node_count):
        node = min_cost.argmin()
        min_cost[node] = visited
        targets, correlation = neighbours[node]
        strength = np.round(correlation, DECIMALS)
        is_linked = strength >= threshold
        link_counts[node] = is_linked.sum()
        indices = np.flatnonzero(is_linked & (min_cost[targets] != visited))
        candidates = targets[indices]
        # Pack the edge sort key into one integer: descending strength, then the two endpoints.
        distance = np.rint((1 - strength[indices]) * 10**DECIMALS).astype(np.int64)
        cost = (
            distance * node_count + np.minimum(node, candidates)
        ) * node_count + np.maximum(node, candidates)
        improved = cost < min_cost[candidates]
        min_cost[candidates[improved]], parents[candidates[improved]] = (
            cost[improved],
            node,
        )
        parent_correlation[candidates[improved]] = correlation[indices[improved]]
    return parents, parent_correlation, link_counts


def _correlate_tile(tile: Tile) -> tuple[np.ndarray, np.ndarray]:
    """Return left-by-right matrices of correlations (NaN where undefined) and overlapping date counts."""
    # Centre on the median so that a mostly constant series is exactly zero wherever it is constant.
    medians = np.concatenate(
        [
            np.nanmedian(tile.values[row_slice], axis=1)
            for row_slice in make_row_slices(len(tile.values))
        ]
    )

    def build_operand(rows: np.ndarray) -> _Side:
        centred = tile.values[rows] - medians[rows, None]
        missing = np.isnan(centred)
        centred[missing] = 0.0
        return _Side(rows, centred, centred * centred, (~missing).astype(float))

    shape = (len(tile.left), len(tile.right))
    right = build_operand(tile.right)
    correlation = np.empty(shape)
    date_counts = np.empty(shape, np.int32)
    for row_slice in make_row_slices(len(tile.left)):
        correlation[row_slice], date_counts[row_slice] = _correlate_operands(
            tile, build_operand(tile.left[row_slice]), right
        )
    return correlation, date_counts


def _correlate_operands(
    tile: Tile, left: _Side, right: _Side
) -> tuple[np.ndarray, np.ndarray]:
    x = left.centred
    has_x = left.present
    y = right.centred.T
    has_y = right.present.T
    date_counts = has_x @ has_y
    sum_x = x @ has_y
    sum_y = has_x @ y
    sum_sq_x = left.squared @ has_y
    sum_sq_y = has_x @ right.squared.T
    eligible = (
        (date_counts >= MIN_DATES)
        & (sum_sq_x > 0)
        & (sum_sq_y > 0)
        & (left.rows[:, None] != right.rows)
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_sq_x - sum_x**2 / date_counts
        sq_dev_y = sum_sq_y - sum_y**2 / date_counts
        correlation = (x @ y - sum_x * sum_y / date_counts) / (
            np.sqrt(sq_dev_x) * np.sqrt(sq_dev_y)
        )
    # Recompute pairs with a near-constant series on the overlapping dates, to avoid catastrophic cancellation.
    for row, column in np.argwhere(
        eligible & ((sq_dev_x < 1e-4 * sum_sq_x) | (sq_dev_y < 1e-4 * sum_sq_y))
    ):
        pair = tile.values[[left.rows[row], right.rows[column]]]
        pair = pair[:, ~np.isnan(pair).any(axis=0)]
        correlation[row, column] = (
            np.corrcoef(pair)[0, 1] if np.ptp(pair, axis=1).all() else np.nan
        )
    return np.where(eligible, np.clip(correlation, -1, 1), np.nan), date_counts.astype(
        np.int32
    )
