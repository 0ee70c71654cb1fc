"""Graph traversal using a logarithmic number of joins, regardless of path length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from bondrecon.operators.skew import skew_join
from bondrecon.storage.scratch import materialize

# Pointer-jumping joins between materializations. A higher value means fewer passes.
_POINTER_JUMPS_PER_PASS = 3


def find_roots(nodes: DataFrame, node_column: str, parent_column: str) -> DataFrame:
    """Return each node's ``root`` and the number of ``hops`` to it. Nodes must be unique.

    A root is a node whose parent is null or unknown. Both columns are null for a path that enters
    a cycle. Each pass uses pointer jumping: a node's furthest known ancestor is replaced with that
    ancestor's own, multiplying the distance covered. Depths are contiguous, so once a pass resolves
    no new nodes, only paths into cycles remain.
    """
    known_parents = nodes.select(
        col(node_column).alias(parent_column), lit(True).alias("has_parent")
    )
    is_root = isnull("has_parent")
    paths = materialize(
        skew_join(
            nodes.select(node_column, parent_column),
            known_parents,
            [parent_column],
            "left",
        ).select(
            node_column,
            when(is_root, col(node_column))
            .otherwise(col(parent_column))
            .alias("ancestor"),
            (~is_root).cast("long").alias("hops"),
            is_root.alias("rooted"),
        )
    )

    unresolved_count = paths.filter("NOT rooted").count()
    previous_count = None
    while unresolved_count not in (0, previous_count):
        ancestor_paths = paths.toDF("ancestor", "further", "further_hops", "rooted")
        extended = paths.filter("NOT rooted")
        for _ in range(_POINTER_JUMPS_PER_PASS):
            extended = skew_join(
                extended.drop("rooted"), ancestor_paths, ["ancestor"]
            ).select(
                node_column,
                col("further").alias("ancestor"),
                (col("hops") + col("further_hops")).alias("hops"),
                "rooted",
            )
        paths = materialize(paths.filter("rooted").union(extended))
        unresolved_count, previous_count = (
            paths.filter("NOT rooted").count(),
            unresolved_count,
        )

    return paths.select(
        node_column,
        when(col("rooted"), col("ancestor")).alias("root"),
        when(col("rooted"), col("hops")).alias("hops"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a ``component`` label for each ``node`` linked to another in two-column ``edges``.

    The label is one of the component's nodes. Uses randomised contraction (Bögeholz, Brand and
    Todor, 2020): each node is merged into its lowest-hash neighbour, which shrinks any graph,
    including long chains, by a constant factor per pass. Fully contracted components drop out.
    High-degree nodes are only aggregated or joined; their neighbours are never collected.
    """
    active_edges = materialize(_deduplicate_edges(edges.toDF("a", "b")))
    mappings: list[DataFrame] = []
    while not active_edges.isEmpty():
        mapping = _find_min_neighbours(active_edges, seed=len(mappings))
        mappings.append(mapping)
        active_edges = materialize(
            _deduplicate_edges(
                _relabel_nodes(_relabel_nodes(active_edges, "a", mapping), "b", mapping)
            )
        )

    # Compose the mappings in reverse, smallest first, so the full graph is joined only once.
    labels = mappings.pop() if mappings else active_edges.toDF("node", "component")
    for mapping in reversed(mappings):
        labels = _relabel_nodes(mapping, "component", labels)
    return labels.select("node", "component")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.filter(col("a") != col("b")).distinct()


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    min_endpoint = least(
        *(
            struct(xxhash64(lit(seed), endpoint), col(endpoint).alias("node"))
            for endpoint in ("a", "b")
        )
    )
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("lower_end")
    )
    return endpoints.groupBy("node").agg(F.min("lower_end")["node"].alias("component"))


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace nodes in ``column`` with their label in ``mapping``; unmapped nodes are unchanged."""
    targets = mapping.select(
        col("node").alias(column), col("component").alias("_target")
    )
    joined = skew_join(df, targets, [column], "left")
    return joined.withColumn(column, coalesce("_target", column)).drop("_target")
