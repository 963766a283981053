"""Score shallow trees with bitmask lookups instead of traversal (based on QuickScorer, Lucchese et al., 2015).

Each leaf of a tree is one bit. A feature value clears the bits of the leaves under the branches it does not
take. After all of a row's features are applied, the only bit still set identifies the leaf that the row reaches.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import TYPE_CHECKING, Self

import numpy as np

if TYPE_CHECKING:
    from riskloom.models.trees import Trees

MAX_LEAVES = 64

# The lookup tables hold up to one mask per (split, tree) pair; this limit keeps them within 16 MB.
MAX_MASKS = 2_000_000


@dataclass(frozen=True)
class LeafMasks:
    """Bitmask lookup tables for a tree ensemble.

    For each feature, `cuts` holds the sorted split thresholds and `masks` is indexed by threshold interval
    and tree. `values` is indexed by tree and leaf.
    """

    cuts: dict[int, np.ndarray]
    masks: dict[int, np.ndarray]
    all_leaves: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, trees: "Trees") -> Self | None:
        """Build the lookup tables, or return None if the trees are too large or branches share a node."""
        is_split = trees.children[:, 0] != np.arange(len(trees.value))
        num_leaves = (
            int(np.diff(trees.roots, prepend=0, append=len(is_split)).max()) + 1
        ) // 2
        in_degrees = np.bincount(
            np.append(trees.roots, trees.children[is_split]), minlength=1
        )
        if (
            num_leaves > MAX_LEAVES
            or is_split.sum() * len(trees.roots) > MAX_MASKS
            or (in_degrees != 1).any()
        ):
            return None
        all_leaves = np.zeros(len(trees.roots), np.min_scalar_type(2**num_leaves - 1))
        used_features = np.unique(trees.feature[is_split]).tolist()
        cuts = {
            feature: np.unique(trees.threshold[is_split & (trees.feature == feature)])
            for feature in used_features
        }
        masks = {
            feature: np.tile(~all_leaves, (len(thresholds) + 1, 1))
            for feature, thresholds in cuts.items()
        }
        values = np.zeros((len(trees.roots), num_leaves))

        def index_leaves(tree: int, node: int, start: int) -> int:
            """Index a subtree's leaves from `start`, fill in its values and masks, and return the next free index."""
            if not is_split[node]:
                values[tree, start] = trees.value[node]
                return start + 1
            middle = index_leaves(tree, trees.children[node, 0], start)
            end = index_leaves(tree, trees.children[node, 1], middle)
            feature = trees.feature[node]
            first_right_interval = cuts[feature].searchsorted(trees.threshold[node]) + 1
            masks[feature][:first_right_interval, tree] &= ~all_leaves.dtype.type(
                2**end - 2**middle
            )
            masks[feature][first_right_interval:, tree] &= ~all_leaves.dtype.type(
                2**middle - 2**start
            )
            return end

        for tree, root in enumerate(trees.roots):
            all_leaves[tree] = 2 ** index_leaves(tree, root, 0) - 1
        return cls(cuts, masks, all_leaves, values)

    def leaf_values(self, matrix: np.ndarray) -> Iterator[np.ndarray]:
        """Return, for each tree, the value of the leaf that each row reaches."""
        leaf_bits = np.tile(self.all_leaves, (len(matrix), 1))
        for feature, cuts in self.cuts.items():
            # Treat NaN as -inf so that it never exceeds a threshold.
            leaf_bits &= self.masks[feature].take(
                cuts.searchsorted(np.fmax(matrix[:, feature], -np.inf)), axis=0
            )
        leaf_bits -= 1
        return map(np.take, self.values, np.bitwise_count(leaf_bits).T)
