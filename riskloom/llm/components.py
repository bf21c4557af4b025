"""Connected components by hooking and pointer jumping (Liu and Tarjan, 2019)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.skew import find_hot_keys, salted_join
from riskloom.runtime import hint_shuffle_join, checkpoint_with_metrics


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each linked ``doc_id`` to its ``component_id``, the smallest id in its component. Root nodes are omitted.

    ``pairs`` has two id columns. In each iteration, the edge from a node to its minimum neighbour is
    redirected to that neighbour's minimum, and every other edge is moved to the minimum neighbours of its
    endpoints. The edge count never increases, and the iteration count is logarithmic in the component diameter.
    """
    endpoints = pairs.toDF("a", "b").filter("a != b")
    edges, metrics = checkpoint_with_metrics(
        endpoints.selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS parent"
        ).distinct(),
        n="count(*)",
        moved="count(*)",
    )
    while metrics["moved"]:
        min_parents = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
        hot_keys = find_hot_keys(
            edges.groupBy("parent").count(), "parent", metrics["n"]
        )
        with_grandparent = salted_join(
            edges,
            min_parents.toDF("parent", "beyond"),
            "parent",
            ["node"],
            "left",
            hot_keys,
        )
        relinked = with_grandparent.join(
            hint_shuffle_join(min_parents), "node"
        ).selectExpr(
            "if(parent = lowest, node, lowest) AS a",
            "coalesce(beyond, parent) AS b",
            "parent != lowest OR beyond IS NOT NULL AS moved",
        )
        deduplicated = (
            relinked.filter("a != b")
            .groupBy(
                F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")
            )
            .agg(F.max("moved").alias("moved"))
        )
        edges, metrics = checkpoint_with_metrics(
            deduplicated, n="count(*)", moved="count_if(moved)"
        )
        edges = edges.drop("moved")
    return edges.toDF("doc_id", "component_id")
