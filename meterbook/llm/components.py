"""Connected components by alternating star operations (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.llm.tasks import aggregate_for_skew_join, store, temporary_tables


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node in its connected component (``component``).

    ``input_edges`` has two columns of non-null node ids. The smallest node of each component is
    omitted from the output. The iteration count is logarithmic in component size rather than
    proportional to diameter, and no iteration collects a node's adjacency list.
    """
    oriented = input_edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS child", "least(a, b) AS parent"
    )
    with temporary_tables(input_edges.sparkSession) as materialize:
        edges = materialize(oriented.filter("child <> parent").distinct())
        while not _is_star_forest(edges):
            edges = materialize(_link_parents_to_min(_shortcut_edges(edges)))
        return store(edges.toDF("node", "component"))


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "stack(2, child, 1, 0, parent, 0, 1) AS (node, up, down)"
    )
    role_counts = endpoints.groupBy("node").agg(F.expr("sum(up) + max(down) AS roles"))
    return role_counts.filter("roles > 1").count() == 0


def _get_min_parents(edges: DataFrame, key_col: str) -> DataFrame:
    return aggregate_for_skew_join(edges, "child", F.min("parent")).toDF(
        key_col, "lowest"
    )


def _shortcut_edges(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's minimum parent, if it has one."""
    joined = edges.join(_get_min_parents(edges, "parent"), "parent", "left")
    return joined.selectExpr("child", "ifnull(lowest, parent) AS parent")


def _link_parents_to_min(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent, and link its other parents to that minimum."""
    joined = edges.join(_get_min_parents(edges, "child"), "child")
    relinked = joined.selectExpr(
        "if(parent = lowest, child, parent) AS child", "lowest AS parent"
    )
    return relinked.distinct()
