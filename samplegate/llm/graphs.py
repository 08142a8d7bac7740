"""Connected components of the graph of duplicate pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplegate.operators.components import connected_components
from samplegate.operators.frames import lookup


def with_components(df: DataFrame, edges: DataFrame, node_col: str) -> DataFrame:
    """Add a ``component`` column: the smallest node id in the connected component of ``node_col``.

    A node without edges is its own component. ``edges`` must have ``node`` and ``other`` columns. Each task holds
    only a bounded subset of the edges.
    """
    labels = connected_components(edges.withColumn("scope", F.lit(0))).select(
        F.col("node").alias(node_col), "component"
    )
    return lookup(df, labels, [node_col]).withColumn(
        "component", F.coalesce("component", node_col)
    )
