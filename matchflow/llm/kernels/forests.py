"""Reduce a partition's edges to spanning forests that preserve its connected components."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_EDGE_BATCH_SIZE = 500_000


def _build_star_edges(edges: list[np.ndarray]) -> pa.RecordBatch:
    nodes, endpoints = np.unique(np.hstack(edges), return_inverse=True)
    left, right = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (roots_differ := root[left] != root[right]).any():
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := root[root]) != root).any():
            root = grandparent
    is_child = nodes[root] != nodes
    return pa.record_batch({"node": nodes[is_child], "parent": nodes[root[is_child]]})


def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert ``node``/``partners`` adjacency lists to edges to each local component's minimum."""
    edge_buffer = []
    for batch in batches:
        nodes = np.repeat(
            batch["node"].to_numpy(), batch["partners"].value_lengths().to_numpy()
        )
        edge_buffer.append(np.array([nodes, batch["partners"].flatten().to_numpy()]))
        if sum(edges.shape[1] for edges in edge_buffer) >= _EDGE_BATCH_SIZE:
            yield _build_star_edges(edge_buffer)
            edge_buffer = []
    if edge_buffer:
        yield _build_star_edges(edge_buffer)
