"""Task-local shingle set operations: MinHash signatures and clustering by exact Jaccard similarity."""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import xxhash

from roadmetrics.llm.words import Words, mix64

MINHASH_PERMUTATIONS = 128
MINHASH_VALUE_BYTES = 2

_PERMUTATIONS = (
    mix64(np.arange(1, MINHASH_PERMUTATIONS + 1, dtype=np.uint64)).astype(np.uint32)
    | np.uint32(1)
)[:, None]
_SHINGLES_PER_BATCH = 1024


def shingle_sets(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words yields a single shingle, and a text with no words yields none.
    """
    words = Words([text.lower() for text in texts])
    window_hashes = words.windows(width)
    sets = []
    for start, count in zip(words.firsts.tolist(), words.counts.tolist()):
        if count >= width:
            shingles = np.sort(window_hashes[start : start + count - width + 1])
            sets.append(
                shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]
            )
        else:
            text_hash = xxhash.xxh3_64_intdigest(
                words.hashes[start : start + count].tobytes()
            )
            sets.append(np.array([text_hash] if count else [], np.uint64))
    return sets


def minhash_signature(shingles: np.ndarray) -> bytes:
    """Return the set's truncated minimum hash under each of ``MINHASH_PERMUTATIONS`` fixed permutations."""
    hashes = shingles.astype(np.uint32)
    minima = np.full(MINHASH_PERMUTATIONS, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        np.minimum(
            minima,
            (_PERMUTATIONS * hashes[start : start + _SHINGLES_PER_BATCH]).min(axis=1),
            out=minima,
        )
    return minima.astype(f"<u{MINHASH_VALUE_BYTES}").tobytes()


class ShingleSetComparison:
    """Compares shingle sets by exact Jaccard similarity, tracking connected components in ``labels``.

    Each set is represented by its size and its symmetric difference from a shared pivot set. This
    preserves the symmetric difference between any two sets and is compact for near-duplicates.
    """

    def __init__(
        self,
        differences: Sequence[np.ndarray],
        sizes: np.ndarray,
        labels: np.ndarray,
        threshold: Fraction,
    ):
        self.sizes = sizes
        self.labels = labels.copy()
        self.threshold = threshold
        self._lengths = np.array([len(difference) for difference in differences])
        self._ends = np.cumsum(self._lengths)
        unique_shingles, self._shingles = np.unique(
            np.concatenate(differences), return_inverse=True
        )
        self._owners = np.repeat(np.arange(len(sizes)), self._lengths)
        self._marked = np.zeros(len(unique_shingles), bool)

    def link(self, set_idx: int) -> None:
        """Compare one set against all sets and merge the matching components under their smallest label."""
        pivot_diff = self._shingles[
            self._ends[set_idx] - self._lengths[set_idx] : self._ends[set_idx]
        ]
        self._marked[pivot_diff] = True
        overlap_counts = np.bincount(
            self._owners[self._marked[self._shingles]], minlength=len(self.sizes)
        )
        self._marked[pivot_diff] = False
        diff_sizes = self._lengths + len(pivot_diff) - 2 * overlap_counts
        intersection = (self.sizes + self.sizes[set_idx] - diff_sizes) // 2
        is_similar = (
            intersection * self.threshold.denominator
            >= (intersection + diff_sizes) * self.threshold.numerator
        )
        matched_labels = np.unique(self.labels[is_similar])
        if len(matched_labels) > 1:
            self.labels[np.isin(self.labels, matched_labels)] = matched_labels[0]
