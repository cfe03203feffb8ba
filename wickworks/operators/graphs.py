"""Chain resolution, spanning forests and connected components, implemented with DataFrame joins.

Each edge has a ``group``, two endpoints ``a`` < ``b`` and a ``weight``. Edges never cross groups, and are
ordered by descending weight, then by endpoints.
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    greatest,
    least,
    min_by,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from wickworks.session import materialize, materialize_with_metric

EDGES_PER_TASK = 500_000


def resolve_chain_ends(links: DataFrame) -> DataFrame:
    """Return the ``end`` of each node's chain and the number of ``hops`` to reach it.

    ``links`` has columns ``node`` and ``next`` (null for a terminal node) and must be acyclic. Pointer
    jumping doubles the distance covered in each iteration, so a chain of n links takes log n joins.
    """
    initial_paths = links.select(
        "node",
        coalesce("next", "node").alias("end"),
        col("next").isNotNull().cast("int").alias("hops"),
        col("next").isNull().alias("arrived"),
    )
    is_unresolved = ~col("arrived")
    paths, has_unresolved = materialize_with_metric(initial_paths, F.max(is_unresolved))
    while has_unresolved:
        extended_paths = (
            paths.filter(is_unresolved)
            .drop("arrived")
            .join(paths.toDF("end", "further", "more_hops", "arrived"), "end")
            .selectExpr("node", "further as end", "hops + more_hops as hops", "arrived")
        )
        paths, has_unresolved = materialize_with_metric(
            paths.filter("arrived").unionByName(extended_paths), F.max(is_unresolved)
        )
    return paths.drop("arrived")


def maximum_spanning_forest(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the edges of the maximum spanning forest, preserving all input columns."""
    forest_parts = [
        selected_edges.select(*edges.columns)
        for selected_edges, _ in _iter_contractions(edges, edges_per_task)
    ]
    return reduce(DataFrame.unionByName, forest_parts)


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` that has an edge to the ``root`` node that identifies its component."""

    def compose_root_maps(current_roots: DataFrame, next_roots: DataFrame) -> DataFrame:
        joined = current_roots.join(next_roots.toDF("root", "new_root"), "root", "left")
        return joined.select("node", coalesce("new_root", "root").alias("root"))

    return reduce(
        compose_root_maps,
        [roots for _, roots in _iter_contractions(edges, edges_per_task)],
    )


def _iter_contractions(
    edges: DataFrame, edges_per_task: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Contract the graph step by step, yielding the selected edges and the ``node`` to ``root`` mapping.

    Each Boruvka step uses only joins and at least halves the node count. Once every group fits in one task,
    Kruskal's algorithm completes the forest. ``u`` and ``v`` are an edge's endpoints in the contracted graph.
    """
    ranked = edges.withColumns(
        {"u": col("a"), "v": col("b"), "rank": struct(-col("weight"), "a", "b")}
    )
    remaining = materialize(ranked)
    while (
        not remaining.groupBy("group")
        .count()
        .filter(col("count") > edges_per_task)
        .isEmpty()
    ):
        selected_edges, roots = _boruvka_step(remaining)
        yield selected_edges, roots
        remaining = materialize(_relabel_edges(remaining, roots))
    remaining = remaining.drop("rank")
    schema = StructType(
        [*remaining.schema, StructField("root", remaining.schema["u"].dataType)]
    )
    forest = remaining.groupBy("group").applyInArrow(_kruskal, schema)
    yield forest, forest.select(
        explode(array("u", "v")).alias("node"), "root"
    ).distinct()


def _boruvka_step(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    best_edges = (
        edges.withColumn("node", explode(array("u", "v")))
        .groupBy("node")
        .agg(min_by(struct(*edges.columns), "rank").alias("edge"))
    )
    # An edge selected by both endpoints forms its component's only cycle; the smaller endpoint becomes the root.
    selected_edges = materialize(
        best_edges.groupBy("edge.rank").agg(
            first("edge").alias("edge"), collect_list("node").alias("nodes")
        )
    )
    node = col("node")
    u = col("edge.u")
    v = col("edge.v")
    is_root = (size("nodes") == 2) & (node == least(u, v))
    links = selected_edges.withColumn("node", explode("nodes")).select(
        "node", when(~is_root, when(node == u, v).otherwise(u)).alias("next")
    )
    return selected_edges.select("edge.*"), resolve_chain_ends(links).select(
        "node", col("end").alias("root")
    )


def _relabel_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace endpoints with their roots, drop self-loops and keep the best-ranked of any parallel edges."""
    columns = edges.columns
    for endpoint in "uv":
        edges = edges.join(roots.toDF(endpoint, f"root_{endpoint}"), endpoint)
    return (
        edges.filter(col("root_u") != col("root_v"))
        .withColumns(
            {"u": least("root_u", "root_v"), "v": greatest("root_u", "root_v")}
        )
        .groupBy("u", "v")
        .agg(min_by(struct(*columns), "rank").alias("edge"))
        .select("edge.*")
    )


def _kruskal(edges: pa.Table) -> pa.Table:
    """Run Kruskal's algorithm and return the maximum spanning forest's edges with their component ``root``.

    Nodes are integer-encoded and edges stay in Arrow, to avoid holding a Python object per edge.
    """
    sort_indices = pc.sort_indices(
        edges, [("weight", "descending"), ("a", "ascending"), ("b", "ascending")]
    )
    nodes = pc.unique(pa.chunked_array([*edges["u"].chunks, *edges["v"].chunks]))
    u_ids, v_ids = (
        memoryview(pc.index_in(edges[endpoint], nodes).to_numpy()) for endpoint in "uv"
    )
    parent = list(range(len(nodes)))

    def find_root(node):
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    selected_indices = []
    for index in memoryview(sort_indices.to_numpy()):
        u = find_root(u_ids[index])
        v = find_root(v_ids[index])
        if u != v:
            parent[u] = v
            selected_indices.append(index)
    return edges.take(selected_indices).append_column(
        "root", nodes.take([find_root(u_ids[index]) for index in selected_indices])
    )
