"""Connected components by local contraction (Lacki, Mirrokni and Wlodarczyk, 2018)."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from wickworks.llm.scratch import stored
from wickworks.llm.skew import salted_lookup_join


def label_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, label`` for every endpoint of the edges ``a, b``. The label is a node in the same component.

    Each pass labels every node with whichever of itself and its neighbours has the smallest ``_node_priority``,
    then contracts the edges by label. This roughly halves even a path graph, so only a few passes are needed, each
    on less data. Neighbours are aggregated rather than collected and the joins are salted, so neither a
    high-degree node nor a giant component causes task skew.
    """
    labels_by_pass = []
    while not labels_by_pass or not edges.isEmpty():
        priority = partial(_node_priority, finished_passes=len(labels_by_pass))
        min_endpoint = when(priority("a") < priority("b"), col("a")).otherwise(col("b"))
        candidate_labels = edges.select(
            explode(array("a", "b")).alias("node"), min_endpoint.alias("label")
        )
        labels = stored(
            candidate_labels.groupBy("node").agg(
                min_by("label", priority("label")).alias("label")
            )
        )
        labels_by_pass.append(labels)
        edges = stored(_contract_edges(edges, labels))
    return reduce(_compose_labels, reversed(labels_by_pass))


def _node_priority(node: str, finished_passes: int) -> Column:
    """Return a node sort key that stays fixed for two passes, which is enough to contract any star graph.

    The first ordering is by node ID, so a star centred on its smallest node contracts in one pass.
    Later orderings are pseudorandom.
    """
    seed = finished_passes // 2
    return xxhash64(node, lit(seed)) if seed else col(node)


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    endpoints = edges.select(
        struct("a", "b").alias("edge"), explode(array("a", "b")).alias("node")
    )
    labelled = salted_lookup_join(endpoints, labels, ["node"], "edge")
    contracted = labelled.groupBy("edge").agg(
        F.min("label").alias("a"), F.max("label").alias("b")
    )
    return contracted.filter("a != b").select("a", "b").distinct()


def _compose_labels(later: DataFrame, earlier: DataFrame) -> DataFrame:
    joined = salted_lookup_join(
        earlier, later.toDF("label", "merged"), ["label"], "node", "left"
    )
    return joined.select("node", coalesce("merged", "label").alias("label"))
