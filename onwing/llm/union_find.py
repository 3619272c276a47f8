"""Connected components via a distributed union-find, using only DataFrame operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from onwing.llm.workspace import MaterialisedTable, Workspace

_POINTER_JUMPS_PER_PASS = 3


def connected_components(
    edges_df: DataFrame, workspace: Workspace, so_far: MaterialisedTable | None = None
) -> MaterialisedTable:
    """Label each connected component of the edge list (``a``, ``b``) with its smallest node.

    The result has a (``node``, ``root``) row for every non-root node. To update a previous result incrementally,
    pass it as ``so_far`` along with edges between its roots.

    Each iteration hooks every node to its smallest neighbour, compresses paths, and rewrites the edges to
    connect the roots. Every tree merges with another within two iterations, so the iteration count is
    logarithmic. High-degree nodes cause no skew: minima are pre-aggregated before each shuffle, and hot join
    keys are salted.
    """
    edges = workspace.store(_canonicalise_edges(edges_df))
    roots = so_far
    while True:
        parents = edges.table.groupBy(col("b").alias("node")).agg(
            F.min("a").alias("root")
        )
        new_roots = compress_paths(workspace.store(parents), workspace)
        roots = (
            workspace.store(
                find(roots.table, "root", new_roots).unionByName(new_roots.table)
            )
            if roots
            else new_roots
        )
        edges = workspace.store(
            _canonicalise_edges(find(find(edges.table, "a", new_roots), "b", new_roots))
        )
        if not edges.n_rows:
            return roots


def find(
    df: DataFrame, column: str, roots: MaterialisedTable, into: str | None = None
) -> DataFrame:
    """Replace each node in ``column`` with its root, or write the root to the column ``into`` if given."""
    joined = roots.attach_to(df, column, df.columns, "left", names=[column, "_root"])
    return (
        joined.select(*df.columns, "_root")
        .withColumn(into or column, coalesce("_root", column))
        .drop("_root")
    )


def components_to_edges(roots: MaterialisedTable) -> DataFrame:
    """Convert component labels back to an edge list, so they can be combined with new edges."""
    return roots.table.select(col("root").alias("a"), col("node").alias("b"))


def _canonicalise_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.where("a != b").select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )


def compress_paths(
    parents: MaterialisedTable, workspace: Workspace
) -> MaterialisedTable:
    """Apply pointer jumping until every node points directly to its root."""
    while not parents.attach_to(
        parents.table, "root", ["node"], "semi", names=["root", "above"]
    ).isEmpty():
        compressed = parents.table
        for _ in range(_POINTER_JUMPS_PER_PASS if parents.is_small else 1):
            compressed = find(compressed, "root", parents)
        parents = workspace.store(compressed)
    return parents
