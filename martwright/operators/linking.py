"""Connected components of records that share a value, directly or transitively.

Components are found by alternating large-star and small-star passes (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014). The number of passes is logarithmic in the length of the longest chain, the number of
edges never grows, and no task holds an entire component or all neighbours of a node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.skew import skew_join
from martwright.session import materialize


def find_connected_components(rows: DataFrame, member: str, link_col: str) -> DataFrame:
    """Return one row per distinct `member`, with `group_id` (its component's smallest member) and `group_size`.

    Members are linked when they have the same non-null value in `link_col`.
    """
    node_values = materialize(
        rows.select(
            F.col(member).alias("node"), F.col(link_col).alias("value")
        ).distinct()
    )
    non_null_df = node_values.dropna()
    min_node_by_value = non_null_df.groupBy("value").agg(F.min("node").alias("parent"))
    edges = _materialize_edges(
        skew_join(non_null_df, min_node_by_value, ["value"], "inner")
    )
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))

    sizes = edges.groupBy(F.col("parent").alias("group_id")).agg(
        (F.count("*") + 1).alias("group_size")
    )
    nodes = node_values.select("node").distinct().join(edges, "node", "left")
    components = nodes.select(
        F.col("node").alias(member), F.coalesce("parent", "node").alias("group_id")
    )
    return (
        skew_join(components, sizes, ["group_id"])
        .fillna({"group_size": 1})
        .select(member, "group_id", "group_size")
    )


def _materialize_edges(edges: DataFrame) -> DataFrame:
    """Materialize the distinct edges from a `node` to a smaller `parent` to truncate the lineage."""
    return materialize(
        edges.where(F.col("node") != F.col("parent"))
        .select("node", "parent")
        .distinct()
    )


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Repoint each edge from its parent to that parent's smallest parent, if it has one."""
    joined_df = skew_join(
        edges, _get_min_parents(edges).withColumnRenamed("node", "parent"), ["parent"]
    )
    return _materialize_edges(
        joined_df.withColumn("parent", F.coalesce("least", "parent"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its parents to its smallest parent."""
    joined_df = skew_join(edges, _get_min_parents(edges), ["node"], "inner")
    return _materialize_edges(
        joined_df.selectExpr(
            "if(parent = least, node, parent) AS node", "least AS parent"
        )
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge, meaning all parents are component roots."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    is_unconverged = F.bool_or("has_parent") & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unconverged.alias("unsettled"))
        .where("unsettled")
        .isEmpty()
    )
