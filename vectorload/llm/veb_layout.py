"""Merkle tree blocks stored in the van Emde Boas layout (Prokop, 1999).

The tree is split recursively at half its height, with the top subtree stored before each bottom
subtree. The layout is cache-oblivious: a leaf-to-root path touches few pages or cache lines,
whatever their size. No pointers are stored; a node's address is computed from its depth and index.

Each node is a 64-digit hex digest. Missing nodes in a block at the tree's right edge are empty.
"""

from __future__ import annotations

import hashlib

import numpy as np

NODE_DTYPE = np.dtype("S64")


def node_addresses(height: int, depth: int, indices: np.ndarray) -> np.ndarray:
    """Return the addresses of nodes at ``depth`` in a tree whose leaves are at depth ``height``."""
    levels = height + 1
    addresses = np.zeros_like(indices)
    while levels > 1:
        top_levels = levels // 2
        if depth < top_levels:
            levels = top_levels
        else:
            levels = levels - top_levels
            depth = depth - top_levels
            addresses += 2**top_levels - 1 + (indices >> depth) * (2**levels - 1)
            indices = indices & (2**depth - 1)
    return addresses


def build_block(leaves: np.ndarray, height: int) -> np.ndarray:
    """Build the node array, root first, from at most ``2 ** height`` leaves.

    A child with no sibling is hashed on its own.
    """
    nodes = np.zeros(2 ** (height + 1) - 1, NODE_DTYPE)
    addresses = node_addresses(height, height, np.arange(len(leaves)))
    nodes[addresses] = leaves
    for depth in reversed(range(height)):
        children, pair_size = nodes[addresses].tobytes(), 2 * NODE_DTYPE.itemsize
        starts = range(0, len(children), pair_size)
        addresses = node_addresses(height, depth, np.arange(len(starts)))
        nodes[addresses] = [
            hashlib.sha256(children[i : i + pair_size]).hexdigest() for i in starts
        ]
    return nodes


def sibling_addresses(
    height: int, leaf_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sibling's address and whether it is on the left, per leaf and level, bottom-up."""
    path_indices = leaf_indices[:, None] >> np.arange(height)
    addresses = np.empty_like(path_indices)
    for level in range(height):
        addresses[:, level] = node_addresses(
            height, height - level, path_indices[:, level] ^ 1
        )
    return addresses, path_indices % 2 == 1
