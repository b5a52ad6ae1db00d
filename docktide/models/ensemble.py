"""Bitmap-based scoring of shallow tree ensembles, where one bitwise operation evaluates a split for 64 rows."""

from collections.abc import Iterator, Sequence

import numpy as np

from docktide.models.tree_nodes import LEAF_CUT, MAX_BINS, Tree

# The root-to-leaf path must fit in one byte. Deeper trees have too many nodes to benefit from bitmaps anyway.
MAX_BITMAP_DEPTH = 8
WORD_ROWS = 64


class Ensemble:
    """Trees padded to complete binary trees for scoring. Each level lists all left children, then all right ones."""

    def __init__(self, trees: Sequence[Tree]):
        self.layouts = [
            (
                _pad_to_complete_tree(tree)
                if tree.level.max() <= MAX_BITMAP_DEPTH
                else tree
            )
            for tree in trees
        ]

    def predictions(self, bins: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each tree's predictions, identical to those of ``Tree.predict``."""
        bitmaps = _split_bitmaps(bins)
        for layout in self.layouts:
            if isinstance(layout, Tree):
                yield layout.predict(bins)
            else:
                levels, leaf_values = layout
                yield leaf_values.take(_leaf_indices(bitmaps, levels)[: bins.shape[1]])


def _pad_to_complete_tree(tree: Tree) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the padded tree's splits per level and leaf values. Leaves above the last level send all rows left."""
    nodes, levels = np.arange(1), []
    for _ in range(tree.level.max()):
        thresholds = tree.cut[nodes]
        left = tree.left[nodes]
        levels.append(
            tree.feature[nodes].astype(np.int32) * MAX_BINS
            + np.minimum(thresholds, MAX_BINS - 1)
        )
        nodes = np.concatenate([left, left + (thresholds != LEAF_CUT)])
    return levels, tree.value[nodes]


def _split_bitmaps(bins: np.ndarray) -> np.ndarray:
    """Return a bitmap of the rows that go right for every possible split, ordered by feature and then threshold."""
    padded = np.pad(bins, ((0, 0), (0, -bins.shape[1] % WORD_ROWS)))
    thresholds = np.arange(MAX_BINS, dtype=np.uint8)
    return np.concatenate(
        [np.packbits(column > thresholds[:, None], axis=1) for column in padded]
    ).view(np.uint64)


def _leaf_indices(bitmaps: np.ndarray, levels: Sequence[np.ndarray]) -> np.ndarray:
    """Return each row's leaf index, which has a bit set for every level at which the row goes right."""
    node_masks = np.empty((2 ** len(levels), bitmaps.shape[1]), np.uint64)
    node_masks[0] = np.iinfo(np.uint64).max
    indices = np.zeros(bitmaps.shape[1] * WORD_ROWS, np.uint8)
    for splits in levels:
        width = len(splits)
        right_masks = np.bitwise_and(
            bitmaps.take(splits, axis=0),
            node_masks[:width],
            out=node_masks[width : 2 * width],
        )
        node_masks[:width] ^= right_masks
        indices += (
            np.unpackbits(np.bitwise_or.reduce(right_masks).view(np.uint8)) * width
        )
    return indices
