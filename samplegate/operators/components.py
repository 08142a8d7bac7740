"""Connected components of a graph whose node ids are unique within a scope, such as a study."""

from collections.abc import Hashable, Iterable, Iterator
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplegate.operators.frames import lookup
from samplegate.runtime.scratch import materialize
from samplegate.runtime.tasks import map_records

MAX_EDGES_PER_CHUNK = 200_000


def connected_components(
    edges: DataFrame, max_edges_per_chunk: int = MAX_EDGES_PER_CHUNK
) -> DataFrame:
    """Label every ``node`` of a ``scope`` with its ``component``: the smallest node it is connected to.

    ``edges`` has non-null ``scope``, ``node`` and ``other`` columns. Edges are sorted and split into
    bounded chunks, regardless of scope or component size, and union-find computes each chunk's local
    components. Related ids mostly sort close together, so few local components share a node. If the resulting
    cross-chunk edges do not fit in one chunk, they are merged by joins in a logarithmic number of passes.
    """
    canonical_edges = materialize(
        edges.where("node != other").selectExpr(
            "scope", "least(node, other) AS node", "greatest(node, other) AS other"
        )
    )
    sorted_edges = canonical_edges.repartitionByRange(
        *canonical_edges.columns
    ).sortWithinPartitions(*canonical_edges.columns)
    local_components = materialize(
        _connect_within_chunks(sorted_edges, max_edges_per_chunk)
    )

    min_local_roots = _min_neighbours(local_components)
    boundary_nodes = lookup(local_components, min_local_roots, ["scope", "node"]).where(
        "other != smallest"
    )
    cross_chunk_edges = materialize(
        boundary_nodes.selectExpr(
            "scope", "other AS node", "smallest AS other"
        ).distinct()
    )
    if cross_chunk_edges.count() <= max_edges_per_chunk:
        roots = _connect_within_chunks(
            cross_chunk_edges.coalesce(1), max_edges_per_chunk
        )
    else:
        roots = _contract_to_stars(cross_chunk_edges)
    labelled = lookup(
        min_local_roots,
        roots.selectExpr("scope", "node AS smallest", "other AS root"),
        ["scope", "smallest"],
    )
    return materialize(
        labelled.selectExpr("scope", "node", "coalesce(root, smallest) AS component")
    )


def _connect_within_chunks(edges: DataFrame, max_edges_per_chunk: int) -> DataFrame:
    """Map each node to the smallest node in its connected component within each chunk."""

    def label_partition(records: Iterator[tuple]) -> Iterator[tuple]:
        for chunk in batched(records, max_edges_per_chunk):
            pairs = (((scope, node), (scope, other)) for scope, node, other in chunk)
            for (scope, node), (_, root) in _union_find(pairs):
                yield scope, node, root

    return map_records(edges, label_partition, edges.schema)


def _union_find[Node: Hashable](
    pairs: Iterable[tuple[Node, Node]],
) -> list[tuple[Node, Node]]:
    parents = {}

    def find_root(node: Node) -> Node:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parent
        return node

    for pair in pairs:
        low, high = sorted(map(find_root, pair))
        parents[high] = low
    return [(node, find_root(node)) for node in parents]


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    """Alternate large-star and small-star steps (Kiveris et al., SoCC 2014) until only stars are left."""
    while True:
        edges = materialize(_small_star(materialize(_large_star(edges))))
        # In a forest of stars, a node with a smaller neighbour has no other neighbour.
        node_states = (
            _symmetrize_edges(edges)
            .groupBy("scope", "node")
            .agg(F.expr("count_if(other < node) > 0 AND count(*) > 1 AS is_unsettled"))
        )
        if node_states.where("is_unsettled").isEmpty():
            return edges.unionByName(
                edges.selectExpr("scope", "other AS node", "other").distinct()
            )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = _symmetrize_edges(edges)
    larger_neighbours = lookup(
        symmetric_edges.where("other > node"),
        _min_neighbours(symmetric_edges),
        ["scope", "node"],
    )
    return larger_neighbours.selectExpr(
        "scope", "other AS node", "least(node, smallest) AS other"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = _min_neighbours(edges)
    edges_to_relink = lookup(edges, min_neighbours, ["scope", "node"]).where(
        "other != smallest"
    )
    new_edges = edges_to_relink.selectExpr(
        "scope", "other AS node", "smallest"
    ).unionByName(min_neighbours)
    return new_edges.withColumnRenamed("smallest", "other").distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("scope", "node").agg(F.min("other").alias("smallest"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "scope", "stack(2, node, other, other, node) AS (node, other)"
    )
