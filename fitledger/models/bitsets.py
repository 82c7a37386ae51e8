"""Bitset-based lookup of the rows that reach selected nodes across many trees.

Binned features allow only a few hundred distinct splits, so the trees of a forest reuse them at different nodes. Each
split condition is evaluated once and cached. A node then costs one operation per eight rows.
"""

from collections.abc import Sequence

import numpy as np

from fitledger.models.splitting import to_feature_major

MOST_NODES = np.iinfo(np.uint8).max


class RowBitsets:
    """Routes a block's binned rows through the trees stored in a node array."""

    def __init__(self, nodes: np.ndarray, codes: np.ndarray):
        self._nodes = nodes
        self._columns = to_feature_major(codes)
        self._above = {}
        self._every_row = np.packbits(np.ones(len(codes), bool))

    def numbers(self, root: int, leaves: Sequence[int]) -> np.ndarray:
        """Return the 1-based position of each row's leaf in ``leaves`` (at most ``MOST_NODES``), or 0 if absent."""
        leaf_numbers = {node_id: i for i, node_id in enumerate(leaves, 1)}
        stack = [(root, self._every_row)]
        bit_planes = np.zeros(
            (len(leaves).bit_length(), len(self._every_row)), np.uint8
        )
        while stack:
            node_id, row_mask = stack.pop()
            feature, threshold, child_offset, _ = self._nodes.item(node_id)
            if child_offset:
                right_mask = row_mask & self._rows_above(feature, threshold)
                stack += (node_id + child_offset, row_mask ^ right_mask), (
                    node_id + child_offset + 1,
                    right_mask,
                )
            elif leaf_number := leaf_numbers.get(node_id):
                for bit in range(leaf_number.bit_length()):
                    if leaf_number >> bit & 1:
                        bit_planes[bit] |= row_mask
        assignments = np.zeros(self._columns.shape[1], np.uint8)
        for bit_plane in bit_planes[::-1]:
            assignments += assignments
            assignments += np.unpackbits(bit_plane, count=len(assignments))
        return assignments

    def _rows_above(self, feature: int, threshold: int) -> np.ndarray:
        if (feature, threshold) not in self._above:
            self._above[feature, threshold] = np.packbits(
                self._columns[feature] > threshold
            )
        return self._above[feature, threshold]
