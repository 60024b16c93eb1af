"""Connected components by hooking and pointer jumping, in a logarithmic number of checkpointed steps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontime.operators.joins import join_by_id
from ontime.operators.materialize import Sized, materialize


def find_tree_roots(parents: DataFrame) -> Sized:
    """Resolve a forest of (``node``, ``parent``) rows to (``node``, ``root``). Root nodes have no row."""
    pointers = materialize(
        parents.select(
            "node", F.col("parent").alias("root"), F.lit(True).alias("moved")
        )
    )
    while not pointers.frame.where("moved").isEmpty():
        next_pointers = pointers.select(
            F.col("node").alias("root"), F.col("root").alias("onward")
        )
        joined = join_by_id(pointers.frame, next_pointers, "root")
        pointers = materialize(
            joined.select(
                "node",
                F.coalesce("onward", "root").alias("root"),
                F.isnotnull("onward").alias("moved"),
            )
        )
    return pointers.select("node", "root")


def merge_trees(roots: Sized, edges: DataFrame) -> Sized:
    """Merge the trees connected by ``edges`` (``node``, ``other``).

    Both ``roots`` and the result use the format returned by :func:`find_tree_roots`.
    """
    while True:
        endpoint_roots = with_root(
            with_root(edges, roots, "node", "first"), roots, "other", "second"
        )
        cross_tree_edges = endpoint_roots.where(
            F.col("first") != F.col("second")
        ).select(
            F.greatest("first", "second").alias("node"),
            F.least("first", "second").alias("other"),
        )
        remaining_edges = materialize(cross_tree_edges.distinct())
        if remaining_edges.rows == 0:
            return roots
        edges = remaining_edges.frame
        new_parents = edges.groupBy("node").agg(F.min("other").alias("parent"))
        roots = find_tree_roots(new_parents.union(roots.frame).hint("rebalance"))


def with_root(
    df: DataFrame, roots: Sized, node_col: str = "node", output_col: str = "root"
) -> DataFrame:
    """Add ``output_col`` with the root of each node in ``node_col``."""
    lookup = roots.select(
        F.col("node").alias(node_col), F.col("root").alias(output_col)
    )
    return join_by_id(df, lookup, node_col).withColumn(
        output_col, F.coalesce(output_col, node_col)
    )
