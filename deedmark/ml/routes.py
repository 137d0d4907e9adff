"""Route binned rows to tree leaves using lookup tables instead of level-by-level traversal."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

LEVELS_PER_JUMP = 4
N_EXITS = 2**LEVELS_PER_JUMP
SPLIT_BITS = 1 << np.arange(N_EXITS - 1, dtype=np.uint16)
LEAVES_PER_MASK = 64


class TreeSplits(NamedTuple):
    """A tree stored as arrays indexed by node.

    Bins up to and including `last_bin` go to node `left`, and the rest to `left + 1`. Leaves point to themselves.
    """

    feature: np.ndarray
    last_bin: np.ndarray
    left: np.ndarray
    depth: int

    def leaves_of(self, bins: np.ndarray) -> np.ndarray:
        return LeafRouter(self, np.arange(len(self.left))).labels_of(bins)


def take_unchecked(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the entries at indices known to be valid. Bounds checking would cost as much as the lookup."""
    return table.take(indices, mode="wrap")


def _build_exit_lookup() -> np.ndarray:
    """Map each bitmask of split decisions to an exit index. Splits are in level order, and a set bit means right."""
    decision_masks = np.arange(2 ** len(SPLIT_BITS))
    nodes = 0
    for _ in range(LEVELS_PER_JUMP):
        nodes = 2 * nodes + 1 + (decision_masks >> nodes & 1)
    return (nodes - len(SPLIT_BITS)).astype(np.uint8)


EXIT_LOOKUP = _build_exit_lookup()


class LeafRouter:
    """Maps rows to their leaf labels, traversing four levels at a time. `labels` has one entry per node.

    Four levels contain 15 splits. One lookup per feature builds a bitmask of a row's split decisions,
    and a final lookup maps that bitmask to the exit node.
    """

    def __init__(self, splits: TreeSplits, labels: np.ndarray) -> None:
        is_internal = splits.left != np.arange(len(splits.left))
        children = np.stack([splits.left, splits.left + is_internal], axis=1)
        self._width = int(splits.last_bin.max()) + 2
        self._jumps = []
        roots = np.array([0])
        for remaining_levels in range(max(splits.depth, 1), 0, -LEVELS_PER_JUMP):
            levels = [roots[:, None]]
            for _ in range(LEVELS_PER_JUMP):
                levels.append(children[levels[-1]].reshape(len(roots), -1))
            exit_nodes = levels[-1].ravel()
            nodes = np.hstack(levels[:-1])
            features = splits.feature[nodes]
            root_indices = np.arange(len(roots))[:, None]
            bits = np.zeros((features.max() + 1, len(roots), self._width), np.uint16)
            np.add.at(
                bits,
                (features, root_indices, splits.last_bin[nodes] + 1),
                SPLIT_BITS[None, :],
            )
            used_features = set(features[is_internal[nodes]].tolist())
            tables = {
                feature: bits[feature].cumsum(axis=1, dtype=np.uint16).ravel()
                for feature in used_features
            }
            if remaining_levels > LEVELS_PER_JUMP:
                roots, transitions = np.unique(exit_nodes, return_inverse=True)
            else:
                transitions = labels[exit_nodes]
            self._jumps.append((tables, transitions))

    def labels_of(self, bins: np.ndarray) -> np.ndarray:
        states = None
        for tables, transitions in self._jumps:
            decision_masks = np.zeros(bins.shape[1], np.uint16)
            offsets = None if states is None else states * self._width
            for feature, table in tables.items():
                decision_masks |= take_unchecked(
                    table, bins[feature] if offsets is None else offsets + bins[feature]
                )
            exit_indices = take_unchecked(EXIT_LOOKUP, decision_masks)
            states = take_unchecked(
                transitions,
                exit_indices if states is None else states * N_EXITS + exit_indices,
            )
        return states


class LeafFilter:
    """Selects the rows in a set of leaves, given the minimum and maximum bin per leaf and feature.

    One lookup per feature gives a bitmask of the leaves whose range contains the row's bin.
    Only the row's own leaf matches on every feature.
    """

    def __init__(self, bounds: np.ndarray, n_bins: int) -> None:
        bins = np.arange(n_bins, dtype=bounds.dtype)
        self._groups = []
        for offset in range(0, len(bounds), LEAVES_PER_MASK):
            min_bins, max_bins = bounds[offset : offset + LEAVES_PER_MASK].T[..., None]
            in_range = (min_bins <= bins) & (bins <= max_bins)
            mask_dtype = np.min_scalar_type(2 ** in_range.shape[1] - 1)
            bits = (1 << np.arange(in_range.shape[1], dtype=mask_dtype))[:, None]
            tables = {
                feature: np.bitwise_or.reduce(bits * matches)
                for feature, matches in enumerate(in_range)
                if not matches.all()
            }
            self._groups.append((offset, np.bitwise_or.reduce(bits), tables))

    def rows_of(
        self, bins: np.ndarray, is_selected: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (row indices, leaf positions) for the selected rows that fall in one of the leaves."""
        for offset, full_mask, tables in self._groups:
            masks = is_selected * full_mask
            for feature, table in tables.items():
                masks &= take_unchecked(table, bins[feature])
            row_indices = np.flatnonzero(masks != 0)
            yield row_indices, np.frexp(
                take_unchecked(masks, row_indices).astype(np.float32)
            )[1] + np.intp(offset - 1)
