"""Word shingles of a slice of texts, their MinHash collections, and exact comparison of shingle sets."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyline.arrays import list_lengths
from tallyline.llm.texts import (
    Words,
    sizes_to_bounds,
    hash_windows,
    mix64,
    concat_ranges,
)


@dataclass(frozen=True)
class SimilaritySettings:
    """Texts are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity of ``percent``.

    A text gets ``collections`` collections of ``collection_hashes`` minhashes, and any two collections make the key
    of one table. By default 160 minhashes thus serve 496 tables with keys of ten, for which plain banding would
    compute 4,960. A pair shares no key with probability 5e-5 at a similarity of 0.8, and 1e-11 at 0.9.
    """

    shingle_words: int = 5
    percent: int = 80
    collections: int = 32
    collection_hashes: int = 5

    def links(self, common, size, other_size):
        """Whether sets of these sizes with ``common`` shingles are linked, for numbers, arrays or columns."""
        return (100 + self.percent) * common >= self.percent * (size + other_size)


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct 64-bit hashes of each text's shingles, and the bounds between texts.

    A to Z are lower-cased. A text of fewer than ``width`` words is one shingle, and one without words has none.
    """
    words = Words(pc.ascii_lower(texts))
    spaced_bounds = sizes_to_bounds(words.counts + width)
    spaced = np.zeros(spaced_bounds[-1], np.uint64)
    spaced[concat_ranges(spaced_bounds[:-1], words.counts)] = words.hashes
    sizes = np.maximum(words.counts - width + 1, words.counts > 0)
    hashes = mix64(
        hash_windows(spaced, width)[concat_ranges(spaced_bounds[:-1], sizes)]
    )

    bounds = sizes_to_bounds(sizes)
    for start, end in pairwise(bounds.tolist()):
        hashes[start:end].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[bounds[:-1][sizes > 0]] = True
    distinct = np.flatnonzero(new)
    return hashes[distinct].view(np.int64), np.searchsorted(distinct, bounds)


def compute_minhash_bands(
    shingles: np.ndarray, bounds: np.ndarray, similarity: SimilaritySettings
) -> np.ndarray:
    """A row per text with a hash of each of its collections of minhashes; zeros for an empty set."""
    filled = np.flatnonzero(np.diff(bounds))
    values = shingles.astype(np.uint32)
    shape = similarity.collections, similarity.collection_hashes, 1
    numbers = np.arange(1, np.prod(shape) + 1, dtype=np.uint64)
    # The values are already random, so multiplying by an odd number is permutation enough.
    minima = np.array(
        [
            np.minimum.reduceat(values * odd, bounds[filled])
            for odd in mix64(numbers).astype(np.uint32) | 1
        ]
    )
    numbered = minima.reshape(*shape[:2], len(filled)) | numbers.reshape(shape) << 32
    collections = np.zeros((len(bounds) - 1, similarity.collections), np.int64)
    collections[filled] = mix64(numbered).sum(axis=1).view(np.int64).T
    return collections


def find_spanning_edges(
    sets: pa.ListArray,
    labels: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    similarity: SimilaritySettings,
) -> list[tuple[int, int]]:
    """Pairs of labels that connect whatever the links between the ``left`` and the ``right`` rows connect.

    Rows with equal labels are known to be connected. Each link found merges two labels, so there are fewer pairs
    than rows, and rows that are connected by then are not compared.
    """
    sizes = list_lengths(sets).astype(np.int64)
    bounds = sizes_to_bounds(sizes)
    vocabulary, shingles = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    present = np.zeros(len(vocabulary), bool)
    labels, links = labels.copy(), []
    for row in np.flatnonzero(left):
        right = right.copy()
        right[row] = False
        close_in_size = similarity.links(
            np.minimum(sizes, sizes[row]), sizes, sizes[row]
        )
        others = np.flatnonzero(right & close_in_size & (labels != labels[row]))
        if not len(others):
            continue
        own = shingles[bounds[row] : bounds[row + 1]]
        present[own] = True
        shared = present.take(
            shingles.take(concat_ranges(bounds[others], sizes[others]))
        )
        present[own] = False
        common = np.add.reduceat(
            shared, sizes_to_bounds(sizes[others])[:-1], dtype=np.int64
        )
        linked = np.unique(
            labels[others[similarity.links(common, sizes[others], sizes[row])]]
        )
        links.extend((labels[row], label) for label in linked)
        labels[np.isin(labels, linked)] = labels[row]
    return links
