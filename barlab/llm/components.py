"""Distributed connected components, each labelled with its smallest node."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barlab.llm.joins import salted_join
from barlab.llm.scratch import ScratchSpace
from barlab.llm.tasks import Output, map_batches, map_groups
from barlab.operators.frames import aggregate, with_expr_columns


def connected_components(edges: DataFrame, block_edges: int = 250_000) -> DataFrame:
    """Return ``node`` and ``component`` for each node connected to a smaller node.

    Any other node is its own component label. ``edges`` has two columns of the same orderable type.
    Edges are undirected; self-loops, duplicates and edges with a null endpoint are ignored.

    The graph is stored as parent pointers from larger to smaller nodes. Each iteration applies
    pointer jumping, then merges parents that share a child, in blocks of about ``block_edges``
    pointers. This converges in a logarithmic number of iterations, each of which is materialized.
    A high-degree node has at most one outgoing pointer per block, and the join on its incoming
    pointers is salted to avoid skew.
    """
    scratch = ScratchSpace(edges.sparkSession, "components")
    node_type = edges.dtypes[0][1]
    schema = f"node {node_type}, parent {node_type}"
    valid_edges = edges.toDF("node", "parent").where("node != parent")
    pointers = scratch.store(
        map_batches(valid_edges, lambda batches: map(_contract_edges, batches), schema)
    )
    while not _is_star_forest(pointers):
        n_blocks = math.ceil(pointers.count() / block_edges)
        grandparents = aggregate(pointers, ["node"], above="min(parent)").toDF(
            "parent", "above"
        )
        jumped = with_expr_columns(
            salted_join(pointers, grandparents, ["parent"], "node"),
            parent="coalesce(above, parent)",
            block=f"pmod(xxhash64(node), {n_blocks})",
        )
        merged = scratch.store(
            map_groups(jumped.drop("above"), ["block"], _contract_edges, schema)
        )
        scratch.discard(pointers)
        pointers = merged
    return pointers.toDF("node", "component")


def with_component(
    df: DataFrame, components: DataFrame, node_col: str, salt_col: str
) -> DataFrame:
    """Add the ``component`` of each row's node, salting the join as ``node_col`` may be skewed."""
    joined = salted_join(
        df, components.toDF(node_col, "component"), [node_col], salt_col
    )
    return with_expr_columns(joined, component=f"coalesce(component, {node_col})")


def local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each node's component label for an in-memory graph on ``range(n_nodes)``."""
    labels = np.arange(n_nodes)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((jumped := labels[labels]) != labels).any():
            labels = jumped
        left, right = labels[left], labels[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return labels


def _contract_edges(edges: pa.RecordBatch) -> Output:
    """Point each non-root node directly at the smallest node reachable within this batch."""
    nodes = pc.unique(pa.concat_arrays([edges["node"], edges["parent"]])).sort()
    endpoints = (
        pc.index_in(edges[column], nodes).to_numpy() for column in ("node", "parent")
    )
    roots = local_connected_components(len(nodes), *endpoints)
    children = np.flatnonzero(roots != np.arange(len(nodes)))
    return {"node": nodes.take(children), "parent": nodes.take(roots[children])}


def _is_star_forest(pointers: DataFrame) -> bool:
    """Return whether every non-root node has exactly one parent and no children."""
    endpoints = pointers.selectExpr(
        "stack(2, node, true, parent, false) AS (id, is_child)"
    )
    node_status = aggregate(
        endpoints, ["id"], unsettled="bool_or(is_child) AND count(*) > 1"
    )
    return node_status.where("unsettled").count() == 0
