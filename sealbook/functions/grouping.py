"""Task-local step of the connected components algorithm, applied to each Arrow batch."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors can run the task without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def label_linked_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each node with the lowest-hash node in its connected component, per batch of edges.

    Expects ``src``, ``dst``, ``src_hash`` and ``dst_hash``; yields ``node``, ``label`` and ``hash``.
    """
    for batch in batches:
        endpoints = pa.concat_arrays([batch["src"], batch["dst"]])
        hashes = pa.concat_arrays([batch["src_hash"], batch["dst_hash"]])
        node_hashes = pa.table({"node": endpoints, "hash": hashes})
        nodes = (
            node_hashes.group_by(["node", "hash"], use_threads=False)
            .aggregate([])
            .sort_by("hash")
        )
        src_idx, dst_idx = np.split(pc.index_in(endpoints, nodes["node"]).to_numpy(), 2)

        parent = np.arange(len(nodes))
        while (parent[src_idx] != parent[dst_idx]).any():
            root_pairs = np.sort([parent[src_idx], parent[dst_idx]], axis=0)
            np.minimum.at(parent, root_pairs[1], root_pairs[0])
            while (parent[parent] != parent).any():
                parent = parent[parent]
        labels = nodes.take(parent).rename_columns(["label", "hash"])
        yield from labels.add_column(0, "node", nodes["node"]).to_batches()
