"""Vectorized whitespace tokenization and 64-bit word n-gram hashing for batches of texts."""

from collections.abc import Sequence

import numpy as np
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


class Words:
    """A batch of UTF-8 texts tokenized on ASCII whitespace, with words indexed across the batch.

    Text ``t`` has ``counts[t]`` words, starting at index ``firsts[t]``. ``starts``, ``ends`` and
    ``text_starts`` are byte offsets into the concatenated buffer.
    """

    def __init__(self, texts: Sequence[bytes]):
        data = b" ".join([b"", *texts, b" " * 8])
        byte_values = np.frombuffer(data, np.uint8)
        is_whitespace = (byte_values == 0x20) | (
            byte_values - np.uint8(0x09) <= 0x0D - 0x09
        )
        boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
        self.starts = boundaries[::2] + 1
        self.ends = boundaries[1::2] + 1
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.firsts = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.firsts)
        self.hashes = _word_hashes(data, self.starts, self.ends - self.starts)

    def __len__(self) -> int:
        return len(self.hashes)

    def left_in_text(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.firsts[1:], self.counts) - np.arange(len(self))

    def windows(self, length: int, seed: int = 0) -> np.ndarray:
        """Hash every n-gram of ``length`` words, including those that cross text boundaries."""
        hashes, span = self.hashes + np.uint64(seed), 1
        while span < length:
            shift = min(span, length - span)
            hashes = mix64(hashes[:-shift] * _HASH_MULTIPLIER + hashes[shift:])
            span += shift
        return hashes


def _word_hashes(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash words in vectorized 8-byte chunks, falling back to per-word xxHash for rare long words."""
    uint64_view = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    hashes = mix64(
        lengths.astype(np.uint64) * _HASH_MULTIPLIER
        ^ uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        pending = pending[remaining > 8]
    for word_idx in pending:
        hashes[word_idx] = xxhash.xxh3_64_intdigest(
            data[starts[word_idx] : starts[word_idx] + lengths[word_idx]]
        )
    return hashes
