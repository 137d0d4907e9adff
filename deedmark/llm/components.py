"""Connected components using joins and aggregations, for skewed graphs with very high-degree nodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedmark.sources.storage import working_folder
from deedmark.sources.tables import materialize_table


def relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace a column's values using a two-column (old, new) mapping. Unmapped values are unchanged."""
    joined = df.join(
        mapping.toDF("_old", "_new"), F.col(column) == F.col("_old"), "left"
    )
    return joined.withColumn(column, F.coalesce("_new", column)).drop("_old", "_new")


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Roots themselves are omitted.

    `edges` must have two numeric columns. Each iteration makes every node's smallest neighbour its
    parent and moves all edges to those parents, until only stars remain (Liu and Tarjan, 2019).
    Neighbours are never collected: the minimum is a partial aggregate, materialized so that adaptive
    query execution can split the skewed join partitions. The result is materialized in `folder`.
    """
    node, other = F.col("node"), F.col("other")
    canonical_edge = [
        F.greatest(node, other).alias("node"),
        F.least(node, other).alias("other"),
    ]
    with working_folder(edges.sparkSession) as temp_folder:
        edges = materialize_table(
            edges.toDF("node", "other").filter(node != other).select(*canonical_edge),
            temp_folder,
        )
        changed_edges = edges
        while not changed_edges.isEmpty():
            parents = materialize_table(
                edges.groupBy("node").agg(F.min("other").alias("parent")), temp_folder
            )
            relabelled = relabel(
                edges.join(parents, "node").withColumn("before", other),
                "other",
                parents,
            )
            is_parent_edge = F.col("before") == F.col("parent")
            updated = relabelled.select(
                F.when(is_parent_edge, node).otherwise(F.col("parent")).alias("node"),
                other,
                (~is_parent_edge | (other != F.col("before"))).alias("moved"),
            )
            edges = materialize_table(
                updated.filter(node != other)
                .groupBy(*canonical_edge)
                .agg(F.max("moved").alias("moved")),
                temp_folder,
            )
            changed_edges = edges.filter("moved")
        return materialize_table(edges.select(node, other.alias("root")), folder)
