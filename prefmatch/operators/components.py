"""Connected components by iterative graph contraction.

In each iteration, every node is labeled with the top-ranked node in its neighborhood, and edges between nodes
with the same label are dropped. Ranks are rehashed each time, so an iteration removes a constant fraction of the
nodes on average. A chain of any length or order therefore needs only O(log n) iterations, on shrinking data
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prefmatch.operators.joins import lookup
from prefmatch.sources.folders import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``(node, other)``, return each ``node`` with its component's ``smallest`` node and ``size``.

    Nodes that have only self-loops are omitted.
    """
    edges = materialize(_normalize_edges(edges), "links")
    # Rank by node id first, so that any star centered on its smallest node contracts in a single iteration.
    label_maps = [_assign_node_labels(edges, seed=None)]
    while not (
        edges := materialize(_contract_edges(edges, label_maps[-1]), "links")
    ).isEmpty():
        label_maps.append(_assign_node_labels(edges, seed=len(label_maps)))

    final_labels = label_maps.pop()
    while label_maps:
        final_labels = _relabel_nodes(label_maps.pop(), "name", final_labels)
    final_labels = materialize(final_labels, "components")

    components = final_labels.groupBy("name").agg(
        F.min("node").alias("smallest"), F.count("*").alias("size")
    )
    return lookup(final_labels, components, ["name"], "inner").drop("name")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("node", "other").alias("node"), F.greatest(
        "node", "other"
    ).alias("other")
    return edges.filter(F.col("node") != F.col("other")).select(*endpoints).distinct()


def _assign_node_labels(edges: DataFrame, seed: int | None) -> DataFrame:
    """Return each node with its new label in ``name``. Map-side aggregation keeps high-degree nodes cheap."""
    ranked_endpoints = (
        F.struct(
            (F.lit(0) if seed is None else F.xxhash64(F.lit(seed), endpoint)).alias(
                "rank"
            ),
            F.col(endpoint).alias("name"),
        )
        for endpoint in ("node", "other")
    )
    candidates = edges.select(
        F.explode(F.array("node", "other")).alias("end"),
        F.least(*ranked_endpoints).alias("offer"),
    )
    return candidates.groupBy(F.col("end").alias("node")).agg(
        F.min("offer")["name"].alias("name")
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    return _normalize_edges(
        _relabel_nodes(_relabel_nodes(edges, "node", labels), "other", labels)
    )


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their new labels, leaving unlabeled nodes unchanged."""
    labeled = lookup(
        df, labels.select("node", "name").toDF(column, "_new_name"), [column]
    )
    return labeled.withColumn(column, F.coalesce("_new_name", column)).drop("_new_name")
