"""Task-local BPE merging, for a single piece of any length or a vectorized batch of short pieces."""

import heapq
from array import array
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd

# Up to this length, a linear scan for the lowest-ranked pair is cheaper than maintaining a heap.
MAX_SCAN_BYTES = 48

_NO_RANK = 2**31 - 1


class PairTable:
    """Lookup table from a pair of token IDs to the rank of their merged token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        pair_ranks = {
            ranks[token[:split_at]] << 32 | ranks[token[split_at:]]: rank
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        }
        # Missing pairs get index -1, which selects the trailing _NO_RANK sentinel.
        self._pairs = pd.Index(list(pair_ranks), np.int64)
        self._ranks = np.array([*pair_ranks.values(), _NO_RANK], np.int32)
        self._of_byte = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._of_two_bytes = self._rank(
            np.repeat(self._of_byte, 256), np.tile(self._of_byte, 256)
        ).reshape(256, 256)

    def merge_all(self, pieces: Sequence[bytes]) -> Iterator[tuple[int, bytes]]:
        """Yield the index and packed token IDs of each piece of 1 to ``MAX_SCAN_BYTES`` bytes.

        Pieces with the same token count form the rows of a matrix. Each step merges the lowest-ranked
        pair in every row, then stacks the result with the pieces that started one token shorter.
        """
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        offsets = np.cumsum(lengths) - lengths
        data = np.frombuffer(b"".join(pieces), np.uint8)
        max_width = min(lengths.max(initial=1), MAX_SCAN_BYTES)
        indices = lengths[:0]
        ids = np.empty((0, max_width), np.int32)
        ranks = np.empty((0, max_width - 1), np.int32)
        for width in range(max_width, 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            new_bytes = data[offsets[new_indices, None] + np.arange(width)]
            indices = np.append(indices, new_indices)
            ids = np.vstack([ids, self._of_byte[new_bytes]])
            ranks = np.vstack(
                [ranks, self._of_two_bytes[new_bytes[:, :-1], new_bytes[:, 1:]]]
            )
            is_done = (ranks == _NO_RANK).all(axis=1)
            yield from zip(
                indices[is_done].tolist(),
                ids[is_done].ravel().view(f"V{4 * width}").tolist(),
            )
            if width > 1:
                indices, (ids, ranks) = indices[~is_done], self._step(
                    ids[~is_done], ranks[~is_done]
                )

    def _step(
        self, ids: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the leftmost lowest-ranked pair in each row, updating ranks only for the two affected pairs."""
        rows = np.arange(len(ids))
        merge_positions = ranks.argmin(axis=1)
        width = ranks.shape[1]
        is_before_merge = np.arange(width) < merge_positions[:, None]
        ids = np.where(is_before_merge, ids[:, :-1], ids[:, 1:])
        ids[rows, merge_positions] = ranks[rows, merge_positions]
        ranks = np.where(is_before_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
        for affected_positions in (merge_positions - 1, merge_positions):
            valid_rows = np.flatnonzero(
                (affected_positions >= 0) & (affected_positions < width - 1)
            )
            positions = affected_positions[valid_rows]
            ranks[valid_rows, positions] = self._rank(
                ids[valid_rows, positions], ids[valid_rows, positions + 1]
            )
        return ids, ranks

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks[self._pairs.get_indexer(left.astype(np.int64) << 32 | right)]


def merge(ranks: Mapping[bytes, int], data: bytes) -> bytes:
    """Merge the lowest-ranked adjacent pair until no merges remain, and return the packed token IDs."""
    tokens = (
        _merge_by_scans(ranks, data)
        if len(data) <= MAX_SCAN_BYTES
        else _merge_by_heap(ranks, data)
    )
    return array("i", map(ranks.__getitem__, tokens)).tobytes()


def _merge_by_scans(ranks: Mapping[bytes, int], data: bytes) -> list[bytes]:
    get_rank = ranks.get
    tokens = [data[index : index + 1] for index in range(len(data))]
    pair_ranks = [get_rank(left + right, _NO_RANK) for left, right in pairwise(tokens)]
    while pair_ranks and (min_rank := min(pair_ranks)) != _NO_RANK:
        index = pair_ranks.index(min_rank)
        merged = tokens[index] = tokens[index] + tokens.pop(index + 1)
        del pair_ranks[index]
        if index < len(pair_ranks):
            pair_ranks[index] = get_rank(merged + tokens[index + 1], _NO_RANK)
        if index:
            pair_ranks[index - 1] = get_rank(tokens[index - 1] + merged, _NO_RANK)
    return tokens


def _merge_by_heap(ranks: Mapping[bytes, int], data: bytes) -> list[bytes]:
    token_ends = {index: index + 1 for index in range(len(data))}
    prev_starts = list(range(-1, len(data)))
    heap = []

    def push_pair(start: int, middle: int) -> None:
        if (
            start >= 0
            and middle < len(data)
            and (pair := data[start : token_ends[middle]]) in ranks
        ):
            heapq.heappush(heap, (ranks[pair], start, middle, token_ends[middle]))

    for index in range(len(data)):
        push_pair(index, index + 1)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if token_ends.get(start) == middle and token_ends.get(middle) == end:
            token_ends[start], prev_starts[end] = token_ends.pop(middle), start
            push_pair(prev_starts[start], start)
            push_pair(start, end)
    return [data[start:end] for start, end in token_ends.items()]
