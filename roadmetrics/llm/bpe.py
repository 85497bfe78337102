"""Byte-level byte-pair encoding (BPE) and decoding, implemented as a tree reduction.

Encodings of adjacent spans form a monoid. A text is split in half recursively, mid-word if needed,
until the leaves are short. Adjacent encodings are then combined by re-encoding an expanding window
around their boundary. Decoding concatenates tokens using the same kind of tree.

Why a window is sufficient: a token sequence is the BPE encoding of its bytes if and only if each
adjacent pair is the encoding of its own bytes, because the first merge to cross a token boundary
would also cross it in that pair alone. Once re-encoding leaves a window's first and last tokens
unchanged, every adjacent pair meets this condition, so no token outside the window can change.
"""

import base64
import re
import sys
from array import array
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Mapping
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit, struct
from tokenizers import Regex, normalizers

from roadmetrics.llm.batches import passthrough_columns, slice_batches, texts_of
from roadmetrics.llm.merges import PairTable, merge

# Standard byte-level pre-tokenization pattern: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

LEAF_CHARS = 1024

_TEXTS_PER_BATCH = 512


def load_ranks(path: str) -> dict[bytes, int]:
    """Load a rank file with one base64-encoded token and its rank per line. The rank is also the token ID."""
    fields = Path(path).read_bytes().split()
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in zip(fields[::2], fields[1::2], strict=True)
    }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some single byte")
    return ranks


def encode_texts(
    documents_df: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    leaf_chars: int = LEAF_CHARS,
    round_trip: bool = False,
) -> DataFrame:
    """Replace the ``text`` column with token ``ids``, encoding each match of ``pattern`` separately.

    Null or empty text produces an empty array, and no special tokens are used. Ties between pairs
    are merged leftmost first. Runtime is near-linear even if a text is a single very long word.
    Rows are encoded independently. Other columns pass through unless an output column has the same name.

    ``round_trip`` also adds ``decoded``, as ``decode_ids`` does, but avoids a second Python worker per task.
    """
    broadcast_ranks = documents_df.sparkSession.sparkContext.broadcast(dict(ranks))
    output_columns = (
        {"ids": "array<int>", "decoded": "binary"}
        if round_trip
        else {"ids": "array<int>"}
    )
    input_df = documents_df.select(
        struct(*passthrough_columns(documents_df, ["text", *output_columns])).alias(
            "row"
        ),
        "text",
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(broadcast_ranks.value, pattern, leaf_chars)
        decoder = Decoder(broadcast_ranks.value)
        for batch in slice_batches(batches, "text"):
            encoded = encoder.encode(texts_of(batch["text"]))
            ids = pa.array(
                [np.frombuffer(token_ids, np.int32) for token_ids in encoded],
                pa.list_(pa.int32()),
            )
            result = batch.drop_columns("text").append_column("ids", ids)
            yield (
                result.append_column("decoded", decoder.decode(ids))
                if round_trip
                else result
            )

    schema = input_df.select(
        "row",
        *(
            lit(None).cast(data_type).alias(name)
            for name, data_type in output_columns.items()
        ),
    ).schema
    return input_df.mapInArrow(encode_batches, schema).select("row.*", *output_columns)


def decode_ids(
    encoded_df: DataFrame, ranks: Mapping[bytes, int], output_col: str = "decoded"
) -> DataFrame:
    """Decode ``ids`` into the binary column ``output_col``, replacing it if it exists.

    The bytes may contain partial characters. The result is null if the array is null or contains
    a null or unknown ID.
    """
    broadcast_ranks = encoded_df.sparkSession.sparkContext.broadcast(dict(ranks))

    @arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(broadcast_ranks.value)
        for id_lists in batches:
            for start in range(0, len(id_lists), _TEXTS_PER_BATCH):
                yield decoder.decode(id_lists.slice(start, _TEXTS_PER_BATCH))

    return encoded_df.withColumn(output_col, decode("ids"))


class Encoder:
    """Batch BPE encoder that deduplicates pre-tokenized pieces so each is merged once per batch."""

    def __init__(
        self,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
        leaf_chars: int = LEAF_CHARS,
    ):
        self._ranks = ranks
        self._pattern = regex.compile(pattern)
        self._leaf_chars = max(leaf_chars, 1)
        if self._pattern.groups:
            raise ValueError("the split pattern must not have capturing groups")
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._pairs = PairTable(ranks)
        self._whole: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str]) -> list[array]:
        """Return the token IDs for each text."""
        pieces_per_text = [self._split(text) for text in texts]
        encoded = []
        self._whole = self._encode_whole(list(set().union(*pieces_per_text)))
        for pieces in pieces_per_text:
            offsets = list(accumulate(map(len, pieces), initial=0))
            encoded.append(
                self._encode(pieces, offsets, 0, offsets[-1])
                if offsets[-1]
                else array("i")
            )
        return encoded

    def _encode_whole(self, pieces: list[str]) -> dict[str, bytes]:
        """Map each complete piece to its packed token IDs. A piece in the vocabulary maps directly to its own ID."""
        utf8_pieces = list(map(str.encode, pieces))
        ids = [
            None if rank is None else rank.to_bytes(4, sys.byteorder)
            for rank in map(self._ranks.get, utf8_pieces)
        ]
        for index, merged in self._pairs.merge_all(utf8_pieces):
            ids[index] = ids[index] or merged
        return {
            piece: packed_ids or merge(self._ranks, piece_bytes)
            for piece, piece_bytes, packed_ids in zip(pieces, utf8_pieces, ids)
        }

    def _split(self, text: str) -> list[str]:
        """Pre-tokenize ``text``, treating letters and digits too new for tokenizer libraries as symbols."""
        if text.isascii() or not _newer_unicode_pattern().search(text):
            return self._pattern.findall(text)
        return [
            text[slice(*match.span())]
            for match in self._pattern.finditer(
                _newer_unicode_pattern().sub("\ufffd", text)
            )
        ]

    def _encode(
        self, pieces: list[str], offsets: list[int], start: int, end: int
    ) -> array:
        if end - start <= self._leaf_chars:
            return self._leaf(pieces, offsets, start, end)
        middle = (start + end) // 2
        left = self._encode(pieces, offsets, start, middle)
        right = self._encode(pieces, offsets, middle, end)
        index = bisect_right(offsets, middle) - 1
        piece, piece_start = pieces[index], offsets[index]
        if piece_start == middle:
            return left + right
        left_fragment = piece[
            max(start - piece_start, 0) : middle - piece_start
        ].encode()
        right_fragment = piece[middle - piece_start : end - piece_start].encode()
        if (
            start <= piece_start
            and piece_start + len(piece) <= end
            and left_fragment + right_fragment in self._ranks
        ):
            tail = self._window(reversed(left), len(left_fragment))
            head = self._window(right, len(right_fragment))
            return (
                left[: -len(tail)] + array("i", self._whole[piece]) + right[len(head) :]
            )
        return self._join(left, right, len(left_fragment), len(right_fragment))

    def _leaf(
        self, pieces: list[str], offsets: list[int], start: int, end: int
    ) -> array:
        def encode_clipped_piece(index: int) -> bytes:
            fragment = pieces[index][
                max(start - offsets[index], 0) : end - offsets[index]
            ]
            return (
                self._whole[fragment]
                if len(fragment) == len(pieces[index])
                else merge(self._ranks, fragment.encode())
            )

        first = bisect_right(offsets, start) - 1
        last = bisect_right(offsets, end - 1) - 1
        inner_ids = b"".join(map(self._whole.__getitem__, pieces[first + 1 : last]))
        return array(
            "i",
            encode_clipped_piece(first)
            + inner_ids
            + (encode_clipped_piece(last) if last > first else b""),
        )

    def _join(
        self, left: array, right: array, left_bytes: int, right_bytes: int
    ) -> array:
        """Combine two encodings whose boundary splits a piece, with ``left_bytes`` and ``right_bytes`` on each side."""
        window_radius = 8
        while True:
            tail = self._window(reversed(left), min(window_radius, left_bytes))[::-1]
            head = self._window(right, min(window_radius, right_bytes))
            window = array("i", merge(self._ranks, b"".join(tail + head)))
            left_is_stable = (
                window_radius >= left_bytes or window[0] == left[-len(tail)]
            )
            right_is_stable = (
                window_radius >= right_bytes or window[-1] == right[len(head) - 1]
            )
            if left_is_stable and right_is_stable:
                return left[: -len(tail)] + window + right[len(head) :]
            window_radius *= 2

    def _window(self, ids: Iterable[int], num_bytes: int) -> list[bytes]:
        """Return the shortest token prefix that covers at least ``num_bytes`` bytes."""
        tokens, ids = [], iter(ids)
        while num_bytes > 0:
            tokens.append(self._tokens[next(ids)])
            num_bytes -= len(tokens[-1])
        return tokens


class Decoder:
    """Batch decoder for lists of token IDs."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ids = pa.array(ranks.values(), pa.int64())
        self._tokens = pa.array(ranks.keys(), pa.binary())

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list to bytes, or to null if it is null or contains a null or unknown ID."""
        tokens = self._tokens.take(
            pc.index_in(id_lists.flatten().cast(pa.int64()), self._ids)
        )
        return pc.if_else(
            id_lists.is_valid(),
            _concatenate(tokens, id_lists.value_lengths().fill_null(0).to_numpy()),
            None,
        )


@cache
def _newer_unicode_pattern() -> re.Pattern:
    """Build a pattern for letters and digits known to ``regex`` but not to the Unicode version in ``tokenizers``."""
    alnum_pattern = r"[\p{L}\p{N}]+"
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    newer_chars = normalizers.Replace(Regex(alnum_pattern), "").normalize_str(
        "".join(regex.findall(alnum_pattern, all_chars))
    )
    if not newer_chars:
        return re.compile("(?!)")
    code_points = np.frombuffer(newer_chars.encode("utf-32-le"), "<u4")
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    ranges = "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)
    # Check one wide range first so that most characters skip the many narrow ranges.
    return re.compile(f"[{newer_chars[0]}-{newer_chars[-1]}](?<=[{ranges}])")


def _concatenate(nodes: pa.Array, counts: np.ndarray) -> pa.Array:
    """Concatenate each text's ``counts`` tokens into leaves, then reduce the leaves pairwise. Nulls propagate."""
    fan_in = LEAF_CHARS
    while True:
        parent_counts = np.maximum(-(-counts // fan_in), 1)
        positions = np.arange(parent_counts.sum()) - np.repeat(
            np.cumsum(parent_counts) - parent_counts, parent_counts
        )
        offsets = (
            np.repeat(np.cumsum(counts) - counts, parent_counts) + fan_in * positions
        )
        nodes = pc.binary_join(
            pa.ListArray.from_arrays(np.append(offsets, len(nodes)), nodes), b""
        )
        if len(nodes) == len(counts):
            return nodes
        counts, fan_in = parent_counts, 2
