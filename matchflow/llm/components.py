"""Distributed connected components. The graph does not need to fit in a single task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.llm.frames import left_join_skewed
from matchflow.llm.kernels import forests
from matchflow.sources.workspace import materialize


def _contract_edges(adjacency_df: DataFrame) -> DataFrame:
    return materialize(
        adjacency_df.mapInArrow(forests.contract, "node bigint, parent bigint")
    )


def _describe_nodes(edges_df: DataFrame) -> DataFrame:
    """Find each node's minimum parent, flagging nodes with several parents or a parent and child."""
    as_child = F.struct("node", "parent")
    as_parent = F.struct(
        F.col("parent").alias("node"), F.lit(None).cast("bigint").alias("parent")
    )
    is_internal = F.count("parent").between(1, F.count("*") - 1)
    return (
        edges_df.select(F.inline(F.array(as_child, as_parent)))
        .groupBy("node")
        .agg(
            F.coalesce(F.min("parent"), "node").alias("root"),
            (is_internal | (F.min("parent") != F.max("parent"))).alias("unsettled"),
        )
    )


def connected_components(adjacency_df: DataFrame) -> DataFrame:
    """Label each linked ``node`` with its ``root``, the smallest node in its component.

    ``adjacency_df`` has a bigint ``node`` and an array of ``partners``, with no nulls. A node may
    appear in multiple rows. Each partition is first contracted to star graphs, so the edges of a
    dense cluster are never shuffled. Two steps then alternate until only stars remain, as in
    Kiveris et al. (2014): redirect each edge to its parent's minimum parent, then connect each
    node's parents to each other. The iteration count is logarithmic in the longest path. The
    edges of a large star are never grouped by its centre.
    """
    edges_df = _contract_edges(adjacency_df.select("node", "partners"))
    while True:
        nodes_df = materialize(_describe_nodes(edges_df))
        if nodes_df.filter("unsettled").isEmpty():
            return nodes_df.select("node", "root")
        redirected_df = left_join_skewed(
            edges_df, nodes_df.select(F.col("node").alias("parent"), "root"), "parent"
        )
        edges_df = _contract_edges(
            redirected_df.groupBy("node").agg(F.collect_set("root").alias("partners"))
        )
