"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    when,
)

from lotwise.llm.frames import salted_join, materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each node with the minimum id in its component, given edges between integer columns `id` and `label`.

    The result has the same two columns, with one row per connected node except each component's minimum. Neither
    step increases the edge count, the number of iterations grows logarithmically with component size, and joins are
    salted to handle skew from high-degree nodes.
    """
    max_id = greatest("id", "label")
    min_id = least("id", "label")
    edges = materialize(
        input_edges.filter(max_id != min_id)
        .select(max_id.alias("id"), min_id.alias("label"))
        .distinct()
    )
    while True:
        nodes = materialize(_aggregate_neighbours(edges))
        if nodes.filter(col("lesser") + least("greater", lit(1)) > 1).isEmpty():
            return edges
        edges = materialize(_small_star(_large_star(edges, nodes)))


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    """Return the minimum id among each node and its neighbours, and its counts of smaller and larger neighbours."""
    is_larger_endpoint = col("node") == col("id")
    return (
        edges.withColumn("node", explode(array("id", "label")))
        .groupBy("node")
        .agg(
            F.min("label").alias("least"),
            count_if(is_larger_endpoint).alias("lesser"),
            count_if(~is_larger_endpoint).alias("greater"),
        )
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = salted_join(
        edges, nodes.withColumnRenamed("node", "label"), "label", "greater", ["id"]
    )
    return joined.select("id", col("least").alias("label")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    nodes = edges.groupBy("id").agg(
        F.min("label").alias("least"), count("*").alias("lesser")
    )
    source_id = when(col("label") == col("least"), col("id")).otherwise(col("label"))
    joined = salted_join(edges, nodes, "id", "lesser", ["label"])
    return joined.select(source_id.alias("id"), col("least").alias("label")).distinct()
