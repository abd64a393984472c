"""Connected components of arbitrarily large graphs, computed by iterative contraction."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    min_by,
    when,
    xxhash64,
)

from tillcast.skew import HotKeys
from tillcast.sources.scratch import staged


def relabel(df: DataFrame, labels: DataFrame, *columns: str) -> DataFrame:
    """Replace each ``node`` of ``labels`` by its ``component`` in some columns of stored rows."""
    hot_keys = HotKeys(df, columns, sample_step=1)
    for column in columns:
        lookup = labels.select(
            col("node").alias(column), col("component").alias("_label")
        )
        joined = hot_keys.join(df, lookup, [column], "left")
        df = joined.withColumn(column, coalesce("_label", column)).select(df.columns)
    return df


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges (``a``, ``b``) with a representative node, ``component``.

    Each iteration maps every node to the minimum of itself and its neighbours and contracts the
    edges accordingly, until no edges remain. Nodes are compared by hash, so a chain of ascending
    ids shrinks by a fraction of its length rather than by one node. Adjacency lists are never
    collected.
    """
    edges = staged(edges.select("a", "b"))
    labels = None
    a, b = col("a"), col("b")
    min_endpoint = when(xxhash64(a) < xxhash64(b), a).otherwise(b).alias("lower")
    representative = min_by("lower", xxhash64("lower")).alias("component")
    while True:
        endpoints = edges.select(explode(array(a, b)).alias("node"), min_endpoint)
        step_labels = staged(endpoints.groupBy("node").agg(representative))
        labels = (
            step_labels
            if labels is None
            else staged(relabel(labels, step_labels, "component"))
        )
        contracted = relabel(edges, step_labels, "a", "b").filter(a != b)
        edges = staged(
            contracted.select(least(a, b), greatest(a, b)).toDF("a", "b").distinct()
        )
        if edges.isEmpty():
            return labels
