"""Task-local operations on word shingle sets: shingling, MinHash signatures and exact comparison of small groups."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from lotwise.llm.arrays import GOLDEN, mix64, find_run_starts, hash_words

_SKETCH_BATCH_SIZE = 1024
_MAX_MATRIX_CELLS = 1 << 22


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes. A text under `width` words is one shingle."""
    words = hash_words(texts)
    ngram_hashes = [words.hashes]
    for extra_words in range(1, width):
        ngram_hashes.append(ngram_hashes[-1][:-1] * GOLDEN + words.hashes[extra_words:])

    def get_distinct_shingles(start: int, end: int) -> np.ndarray:
        extra_words = min(width, max(end - start, 1)) - 1
        sorted_hashes = np.sort(ngram_hashes[extra_words][start : end - extra_words])
        return sorted_hashes[find_run_starts(sorted_hashes)]

    return [
        get_distinct_shingles(start, end)
        for start, end in pairwise(words.offsets.tolist())
    ]


def generate_permutations(count: int, seed: int) -> np.ndarray:
    """Generate random odd multipliers, each of which defines a permutation of the 32-bit integers."""
    return (
        np.random.default_rng(seed).integers(1 << 32, size=(count, 1), dtype=np.uint32)
        | 1
    )


def compute_minhash_signature(
    shingles: np.ndarray, multipliers: np.ndarray
) -> np.ndarray:
    """Return the minimum hash under each permutation. Two sets' match rate estimates their Jaccard similarity."""
    signature = np.full(len(multipliers), 0xFFFFFFFF, np.uint32)
    hashes = mix64(shingles).astype(np.uint32)
    for start in range(0, len(hashes), _SKETCH_BATCH_SIZE):
        np.minimum(
            signature,
            (multipliers * hashes[start : start + _SKETCH_BATCH_SIZE]).min(axis=1),
            out=signature,
        )
    return signature


def cluster_similar_sets(
    sets: Sequence[np.ndarray], threshold_percent: int
) -> np.ndarray:
    """Label each set with the lowest index in its connected component.

    Two sets are connected if their Jaccard similarity is at least `threshold_percent`.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    intersections = _count_intersections(sets, sizes)
    adjacency = 100 * intersections >= threshold_percent * (
        sizes[:, None] + sizes - intersections
    )
    np.fill_diagonal(adjacency, False)
    labels = np.arange(len(sets))
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        root = unvisited.argmax()
        frontier = np.array([root])
        while len(frontier):
            labels[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return labels


def _count_intersections(sets: Sequence[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes by blockwise products of the incidence matrix of shared shingles."""
    _, shingle_ids, frequencies = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = frequencies[shingle_ids] > 1
    rows = np.repeat(np.arange(len(sets)), sizes)[is_shared]
    columns = (np.cumsum(frequencies > 1) - 1)[shingle_ids[is_shared]]
    num_shared = np.count_nonzero(frequencies > 1)
    block_width = _MAX_MATRIX_CELLS // len(sets)
    intersections = np.zeros((len(sets), len(sets)), np.int64)
    for block_start in range(0, num_shared, block_width):
        in_block = (columns >= block_start) & (columns < block_start + block_width)
        incidence = np.zeros(
            (len(sets), min(block_width, num_shared - block_start)), np.float32
        )
        incidence[rows[in_block], columns[in_block] - block_start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
