"""An R-tree over the count vectors of the sets in one cell, used to find candidate pairs for a similarity join.

Each set's tokens are hashed into buckets, and the per-bucket counts form its point in the tree. The overlap of two sets
is at most the sum of their element-wise minima. That sum over two bounding boxes' upper corners bounds all their pairs.

The bound stops pruning once buckets hold many tokens each, so larger sets use two, four or more times as many buckets.
Adding the two halves of such a vector gives the vector for half as many buckets.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import combinations_with_replacement, product

import numpy as np

_LEAF_SIZE = 16
_FAN_OUT = 4

# The number of tree dimensions, which is also the minimum number of hash buckets per vector.
_GROUPS = 64
_TOKENS_PER_GROUP = 4


class _TreeNode:
    """An R-tree node, bulk-loaded by splitting on the widest dimension. Set size counts as an extra dimension."""

    def __init__(self, members: np.ndarray, points: np.ndarray, sizes: np.ndarray):
        self.members, self.children = members, []
        self.corner = points[members].max(axis=0)
        self.smallest = int(sizes[members].min())
        self.largest = int(sizes[members].max())
        if len(members) > _LEAF_SIZE:
            coords = np.column_stack([sizes[members], points[members]])
            sorted_members = members[
                np.argsort(coords[:, np.ptp(coords, axis=0).argmax()], kind="stable")
            ]
            splits = np.array_split(
                sorted_members, min(_FAN_OUT, -(-len(members) // _LEAF_SIZE))
            )
            self.children = [_TreeNode(split, points, sizes) for split in splits]


def count_vector(hashes: np.ndarray) -> np.ndarray:
    """Count how many of a set's token hashes fall into each bucket."""
    n_buckets = _GROUPS << (len(hashes) // (_GROUPS * _TOKENS_PER_GROUP)).bit_length()
    return np.bincount(
        (hashes & np.uint64(n_buckets - 1)).view(np.int64), minlength=n_buckets
    ).astype(np.int32)


def meets_jaccard_threshold(overlap, total_size, threshold: Fraction):
    """Check whether ``overlap`` gives a Jaccard similarity of at least ``threshold``, using exact integer math."""
    return overlap * threshold.denominator >= threshold.numerator * (
        total_size - overlap
    )


def find_candidate_pairs(
    vectors: Sequence[np.ndarray], labels: np.ndarray, threshold: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield each pair of vector indices whose similarity upper bound meets ``threshold``, exactly once.

    Pairs with equal ``labels`` are skipped, pruning whole subtrees where possible. The caller may merge
    labels in place during iteration.
    """
    points = np.array([_fold_vector(vector, _GROUPS) for vector in vectors])
    sizes = points.sum(axis=1, dtype=np.int64)

    def passes_refined_bound(a: int, b: int) -> bool:
        if (n_buckets := min(len(vectors[a]), len(vectors[b]))) == _GROUPS:
            return True
        bound = np.minimum(
            _fold_vector(vectors[a], n_buckets), _fold_vector(vectors[b], n_buckets)
        ).sum()
        return meets_jaccard_threshold(bound, sizes[a] + sizes[b], threshold)

    root = _TreeNode(np.arange(len(points)), points, sizes)
    stack = [(root, root)]
    while stack:
        left_node, right_node = stack.pop()
        bound = min(
            int(np.minimum(left_node.corner, right_node.corner).sum()),
            left_node.largest,
            right_node.largest,
        )
        if not meets_jaccard_threshold(
            bound, left_node.smallest + right_node.smallest, threshold
        ):
            continue
        left = left_node.members
        right = right_node.members
        if (labels[left] == labels[right[0]]).all() and (
            labels[right] == labels[left[0]]
        ).all():
            continue
        if left_node is right_node and left_node.children:
            stack += combinations_with_replacement(left_node.children, 2)
        elif left_node.children or right_node.children:
            stack += product(
                left_node.children or [left_node], right_node.children or [right_node]
            )
        else:
            bounds = np.minimum(points[left, None], points[right]).sum(
                axis=2, dtype=np.int64
            )
            is_candidate = meets_jaccard_threshold(
                bounds, sizes[left, None] + sizes[right], threshold
            )
            is_candidate &= labels[left, None] != labels[right]
            rows, columns = np.nonzero(
                np.triu(is_candidate) if left_node is right_node else is_candidate
            )
            pairs = zip(left[rows].tolist(), right[columns].tolist())
            yield from (
                (a, b)
                for a, b in pairs
                if labels[a] != labels[b] and passes_refined_bound(a, b)
            )


def _fold_vector(vector: np.ndarray, n_buckets: int) -> np.ndarray:
    return (
        vector
        if len(vector) == n_buckets
        else vector.reshape(-1, n_buckets).sum(axis=0, dtype=vector.dtype)
    )
