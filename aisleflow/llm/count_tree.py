"""An R-tree over the count vectors of a bounded number of sets (based on Zhang et al., 2017).

Tokens are hashed into buckets, and each set is represented by its per-bucket counts. Within a bucket, two sets share
at most the smaller of their counts, so the sum of the element-wise minima is an upper bound on their overlap. The upper
corners of two bounding boxes likewise bound the overlap of every pair of sets they contain.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations_with_replacement, product
from typing import Any

import numpy as np

from aisleflow.llm.arrays import lengths_to_offsets, lengths_to_segment_ids

LEAF_SIZE = 16
BRANCHING_FACTOR = 4
# The bound is tight when the number of hash buckets is close to the number of tokens per set.
LEAST_GROUPS, MOST_GROUPS = 64, 2_048


def is_similar(overlap: Any, total_size: Any, threshold: Fraction) -> Any:
    """Check if Jaccard similarity meets the threshold, using integer arithmetic. Accepts scalars, arrays or columns."""
    return (
        overlap * threshold.denominator >= (total_size - overlap) * threshold.numerator
    )


@dataclass(frozen=True)
class TreeNode:
    members: np.ndarray
    upper_corner: np.ndarray
    least_size: int
    children: tuple[TreeNode, ...]


class CountTree:
    """An index for finding pairs of sets whose Jaccard similarity meets a threshold.

    ``tokens`` holds one segment of sorted hashes per set, with the given ``lengths``. A segment may omit tokens that
    appear in no other set; ``sizes`` still counts them.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        lengths: np.ndarray,
        sizes: np.ndarray,
        threshold: Fraction,
    ) -> None:
        self._sets = np.split(tokens, lengths_to_offsets(lengths)[1:-1])
        self._sizes, self._threshold = sizes, threshold
        n_buckets = min(max(2 * len(tokens) // len(lengths), LEAST_GROUPS), MOST_GROUPS)
        flat_indices = lengths_to_segment_ids(lengths) * n_buckets + (
            tokens % n_buckets
        ).astype(np.int64)
        self._points = (
            np.bincount(flat_indices, minlength=len(lengths) * n_buckets)
            .astype(np.int32)
            .reshape(-1, n_buckets)
        )
        self._root = self._pack(np.arange(len(lengths)))

    def similar_pairs(self, labels: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield ``(left, right, overlap)`` for each similar pair of sets with different ``labels``.

        The caller may merge labels in place during iteration. Node pairs whose sets all share a label are then pruned.
        """
        for left, right in self._surviving_pairs(self._root, self._root, labels):
            if labels[left] != labels[right]:
                overlap = len(
                    np.intersect1d(
                        self._sets[left], self._sets[right], assume_unique=True
                    )
                )
                if is_similar(
                    overlap, self._sizes[left] + self._sizes[right], self._threshold
                ):
                    yield left, right, overlap

    def _pack(self, members: np.ndarray) -> TreeNode:
        """Bulk-load the tree top-down, splitting each node on its widest dimension. Set size is an extra dimension."""
        points = self._points[members]
        sizes = self._sizes[members]
        children = ()
        if len(members) > LEAF_SIZE:
            coordinates = np.column_stack([sizes, points])
            sorted_members = members[
                np.argsort(coordinates[:, np.ptp(coordinates, axis=0).argmax()])
            ]
            n_children = min(BRANCHING_FACTOR, -(-len(members) // LEAF_SIZE))
            children = tuple(
                map(self._pack, np.array_split(sorted_members, n_children))
            )
        return TreeNode(members, points.max(axis=0), sizes.min(), children)

    def _surviving_pairs(
        self, left: TreeNode, right: TreeNode, labels: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        label = labels[left.members[0]]
        if (labels[left.members] == label).all() and (
            labels[right.members] == label
        ).all():
            return
        bound = np.minimum(left.upper_corner, right.upper_corner).sum()
        if not is_similar(bound, left.least_size + right.least_size, self._threshold):
            return
        if not left.children and not right.children:
            yield from self._surviving_points(left, right)
            return
        cross_pairs = product(left.children or [left], right.children or [right])
        for left_child, right_child in (
            combinations_with_replacement(left.children, 2)
            if left is right
            else cross_pairs
        ):
            yield from self._surviving_pairs(left_child, right_child, labels)

    def _surviving_points(
        self, left: TreeNode, right: TreeNode
    ) -> Iterator[tuple[int, int]]:
        bounds = np.minimum(
            self._points[left.members, None], self._points[right.members]
        ).sum(axis=2)
        is_candidate = is_similar(
            bounds,
            self._sizes[left.members, None] + self._sizes[right.members],
            self._threshold,
        )
        rows, columns = np.nonzero(
            np.triu(is_candidate, 1) if left is right else is_candidate
        )
        return zip(left.members[rows].tolist(), right.members[columns].tolist())
