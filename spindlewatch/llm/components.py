"""Connected components of an edge list, computed in a logarithmic number of iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, greatest, least, lit

from spindlewatch.sources.storage import ManagedFolders


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges as two long columns, return each connected ``node`` and its ``root``, the component's minimum node.

    Edges point from the larger node to the smaller. In each iteration, a node keeps only the edge to its minimum
    neighbour, redirects it to that neighbour's minimum (pointer jumping), and moves its other edges to that
    neighbour. Both sides of every join are checkpointed so adaptive query execution can split skewed partitions.
    """
    storage, src, dst = ManagedFolders(edges.sparkSession), *edges.columns
    edges = edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    edges = storage.checkpoint(
        edges.filter(col("node") != col("root"))
        .distinct()
        .withColumn("moved", lit(True))
    )
    while not edges.filter("moved").isEmpty():
        min_neighbours = storage.checkpoint(
            edges.groupBy("node").agg(F.min("root").alias("lowest"))
        )
        joined_edges = edges.join(min_neighbours, "node").join(
            min_neighbours.toDF("root", "beyond"), "root", "left"
        )
        rewired_edges = joined_edges.selectExpr(
            "if(root = lowest, node, lowest) AS near",
            "coalesce(beyond, root) AS far",
            "root != lowest OR beyond IS NOT NULL AS moved",
        )
        grouped_edges = rewired_edges.filter("near != far").groupBy(
            greatest("near", "far").alias("node"), least("near", "far").alias("root")
        )
        edges = storage.checkpoint(grouped_edges.agg(bool_or("moved").alias("moved")))
        storage.keep_latest(1)
    return edges.select("node", "root").union(
        edges.selectExpr("root AS node", "root").distinct()
    )
