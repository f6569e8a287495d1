"""Set similarity join of two bounded collections, using a dual traversal of signature trees.

A leaf stores one set's token bitmap and size. An inner node stores the bitwise OR of its children's
bitmaps and the range of their sizes. The overlap of any two sets under a pair of nodes is bounded
by the overlap of the nodes' bitmaps and by each node's maximum set size, so the traversal prunes
pairs whose upper bound cannot meet the threshold. For leaves, the bound is the exact overlap.
"""

from typing import NamedTuple

import numpy as np

from gridprep.llm.arrays import lengths_to_row_indices

FANOUT = 16


class Level(NamedTuple):
    """One tree level. Node i's children are the i-th group of `FANOUT` nodes one level down."""

    bitmaps: np.ndarray
    least: np.ndarray
    greatest: np.ndarray


def reaches(overlap, left_size, right_size, threshold_percent: int):
    """Check whether the overlap and set sizes give a Jaccard similarity >= `threshold_percent`."""
    return 100 * overlap >= threshold_percent * (left_size + right_size - overlap)


def build_bitmaps(token_sets: list[np.ndarray]) -> np.ndarray:
    """Encode each set as a row of 64-bit words, with one bit per token found in multiple sets.

    Bits are assigned in order of first occurrence, so adjacent sets occupy few words.
    """
    tokens = np.concatenate(token_sets)
    _, first_indices, inverse, counts = np.unique(
        tokens, return_index=True, return_inverse=True, return_counts=True
    )
    is_new = np.zeros(len(tokens), bool)
    is_new[first_indices[counts > 1]] = True
    is_shared = counts[inverse] > 1
    bits = (np.cumsum(is_new) - 1)[first_indices[inverse[is_shared]]]
    set_indices = lengths_to_row_indices([len(token_set) for token_set in token_sets])[
        is_shared
    ]
    bitmaps = np.zeros((len(token_sets), is_new.sum() // 64 + 1), np.uint64)
    masks = np.uint64(1) << (bits % 64).astype(np.uint64)
    np.bitwise_or.at(
        bitmaps.reshape(-1), set_indices * bitmaps.shape[1] + bits // 64, masks
    )
    return bitmaps


def build_tree(bitmaps: np.ndarray, sizes: np.ndarray, height: int) -> list[Level]:
    """Build a signature tree and return its levels, leaves first."""
    levels = [Level(bitmaps, sizes, sizes)]
    while len(levels) < height:
        children = levels[-1]
        starts = np.arange(0, len(children.least), FANOUT)
        combined = [
            np.bitwise_or.reduce(children.bitmaps[i : i + FANOUT]) for i in starts
        ]
        min_sizes = np.minimum.reduceat(children.least, starts)
        levels.append(
            Level(
                np.stack(combined),
                min_sizes,
                np.maximum.reduceat(children.greatest, starts),
            )
        )
    return levels


def similarity_mask(
    bitmaps: np.ndarray,
    sizes: np.ndarray,
    left: slice,
    right: slice,
    threshold_percent: int,
) -> np.ndarray:
    """Return a mask of (`left`, `right`) set pairs with Jaccard similarity >= `threshold_percent`.

    For a self-join, only pairs above the diagonal are marked.
    """
    matches = np.zeros((len(sizes[left]), len(sizes[right])), bool)
    height = next(h for h in range(1, 64) if FANOUT**h >= max(matches.shape))
    trees = [build_tree(bitmaps[side], sizes[side], height) for side in (left, right)]
    stack = [(height - 1, 0, 0, np.arange(bitmaps.shape[1]))]
    while stack:
        level, left_start, right_start, word_indices = stack.pop()
        rows = slice(left_start, left_start + FANOUT)
        columns = slice(right_start, right_start + FANOUT)
        left_nodes = trees[0][level]
        right_nodes = trees[1][level]
        intersection = left_nodes.bitmaps[rows].take(word_indices, 1)[
            :, None
        ] & right_nodes.bitmaps[columns].take(word_indices, 1)
        max_overlap = np.minimum(
            np.bitwise_count(intersection).sum(2, dtype=np.int64),
            np.minimum.outer(left_nodes.greatest[rows], right_nodes.greatest[columns]),
        )
        candidates = reaches(
            max_overlap,
            left_nodes.least[rows, None],
            right_nodes.least[columns],
            threshold_percent,
        )
        if left == right and left_start == right_start:
            candidates = np.triu(candidates, 1 if level == 0 else 0)
        if level == 0:
            matches[rows, columns] = candidates
            continue
        for row, column in np.argwhere(candidates):
            child_starts = (
                FANOUT * (left_start + row),
                FANOUT * (right_start + column),
            )
            stack.append(
                (level - 1, *child_starts, word_indices[intersection[row, column] != 0])
            )
    return matches
