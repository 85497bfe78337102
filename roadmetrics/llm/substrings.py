"""Cross-document substring deduplication by iteratively doubling the window length.

A window of words can be a duplicate only if both its halves are. The first level therefore checks
all short windows, and each later level checks windows of twice the length whose halves both matched.

Documents are written once, in blocks, and never shuffled. At each level, a block emits its distinct
candidate windows as sorted hashes, packed into one row per hash-range bucket. Each bucket compares
the candidates from all blocks and replies with two bits per hash. Even a passage that appears in a
third of all documents costs only one hash per block, so there are no hot keys.
"""

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from pyspark.sql.types import StructType

from roadmetrics import storage
from roadmetrics.llm.batches import (
    arrow_schema,
    to_bytes_list,
    passthrough_columns,
    slice_batches,
)
from roadmetrics.llm.words import Words

BLOCK_BYTES = 4 * 2**20
BLOCKS_PER_BUCKET = 2

_MAX_ID = np.iinfo(np.int64).max

# A message holds candidate hashes, a reply, or (if the bucket is negative) the block's own candidate bitmap.
_MESSAGE_SCHEMA = "block bigint, bucket bigint, entries bigint, payload binary"
_DEDUPLICATED_SCHEMA = "text string, n_words bigint, n_removed bigint, removed array<struct<first_word: bigint, words: bigint>>"


@dataclass(frozen=True)
class _Level:
    """A pass at one window length. Prefilter levels tolerate false positives, so they send short hashes and no IDs."""

    length: int
    buckets: int
    decides: bool

    @property
    def entry(self) -> np.dtype:
        return np.dtype(
            [("key", "<u8"), ("first_id", "<i8")] if self.decides else [("key", "<u4")]
        )


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = 50,
    first_words: int | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove from ``text`` every window of ``min_words`` words that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization, and windows are matched
    against the original input. Doubling starts at ``first_words`` (default: a quarter of ``min_words``).
    It stops when no candidates remain, or at ``min_words``, since longer windows cover no additional
    words. Two windows match if they share a 64-bit hash within a bucket assigned by a second hash.

    Every row is returned, with ``n_words``, ``n_removed`` and the ``removed`` word spans replacing any
    existing columns of those names. Whitespace outside the removed spans is preserved. Null text stays
    null and has no words, and long texts are searched in full. Duplicates within a document, or between
    rows with the same ID, are not removed. Null IDs sort last.
    """
    if (
        min_words < 1
        or not 1
        <= (first_words := first_words or math.ceil(min_words / 4))
        <= min_words
    ):
        raise ValueError("the first window must have between 1 and min_words words")
    output_columns = arrow_schema(_DEDUPLICATED_SCHEMA).names
    passthrough = struct(*passthrough_columns(documents, output_columns)).alias("rest")
    blocks = _store_in_blocks(
        documents.select("doc_id", "text", passthrough), block_bytes
    )
    *_, (level, replies) = _iter_levels(blocks, first_words, min_words, min_words)
    spark_schema = StructType.fromDDL(_DEDUPLICATED_SCHEMA).add(blocks.schema["rest"])
    schema = arrow_schema(spark_schema)

    def deduplicate(rows: pa.Table, messages: pa.Table) -> pa.Table:
        block = _Block(rows)
        duplicate_windows = (
            block.settle(level, messages)[1] if level.decides else np.empty(0, np.int64)
        )
        return pa.table(
            {**block.without(duplicate_windows, min_words), "rest": block.rows["rest"]},
            schema,
        )

    return (
        _cogroup_messages(blocks, replies)
        .applyInArrow(deduplicate, spark_schema)
        .select("rest.*", *output_columns)
    )


def longest_repeats(
    documents: DataFrame, first_words: int = 8, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Estimate the length of each document's longest shared passage, doubling until no candidates remain.

    Returns ``doc_id`` and ``repeat_words``, the largest window length (``first_words`` times a power
    of two) at which the document matches one with a different ID. Documents with no match, including
    null texts, are omitted. The distribution of these lengths is useful for tuning ``min_words``.
    """
    blocks = _store_in_blocks(documents.select("doc_id", "text"), block_bytes)

    def find_matches(level: _Level, replies: DataFrame) -> DataFrame:
        def get_matched_ids(rows: pa.Table, messages: pa.Table) -> pa.Table:
            block = _Block(rows)
            return block.rows.select(["doc_id"]).take(
                np.unique(block.text_of(block.settle(level, messages)[0]))
            )

        matches_df = _cogroup_messages(blocks, replies).applyInArrow(
            get_matched_ids, blocks.select("doc_id").schema
        )
        return matches_df.withColumn("words", lit(level.length))

    matches_df = reduce(
        DataFrame.union,
        (
            find_matches(*step)
            for step in _iter_levels(blocks, first_words, first_words, math.inf)
        ),
    )
    return matches_df.groupBy("doc_id").agg(F.max("words").alias("repeat_words"))


def _store_in_blocks(rows: DataFrame, block_bytes: int) -> DataFrame:
    """Write rows bucketed by block, without a shuffle, so later stages shuffle only messages and never text."""
    spark = rows.sparkSession

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, batch in enumerate(
            slice_batches(batches, "text", block_bytes),
            TaskContext.get().partitionId() << 32,
        ):
            positions = np.arange(len(batch))
            yield batch.append_column(
                "block", np.full_like(positions, block_id)
            ).append_column("place", positions)

    indexed_df = rows.mapInArrow(
        assign_blocks,
        rows.schema.toNullable().add("block", "long").add("place", "long"),
    )
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    n_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        4 * spark.sparkContext.defaultParallelism,
    )
    table = f"roadmetrics_blocks_{uuid.uuid4().hex}"
    indexed_df.write.bucketBy(min(n_tasks, max_buckets), "block").saveAsTable(
        table,
        format="parquet",
        path=storage.create_scratch_folder(spark),
        compression="zstd",
    )
    blocks = spark.table(table)
    # The table is external, so dropping it cleans up the catalog while the DataFrame keeps its files and bucketing.
    spark.sql(f"DROP TABLE {table}")
    return blocks


def _iter_levels(
    blocks: DataFrame, start_length: int, verify_length: int, max_length: float
) -> Iterator[tuple[_Level, DataFrame]]:
    """Yield each level and its replies, from ``start_length`` up to ``max_length`` or until no candidates remain."""
    n_buckets = max(1, blocks.select("block").distinct().count() // BLOCKS_PER_BUCKET)
    level = None
    replies = blocks.sparkSession.createDataFrame(
        arrow_schema(_MESSAGE_SCHEMA).empty_table()
    )
    while level is None or (level.length < max_length and not replies.isEmpty()):
        length = min(2 * level.length, max_length) if level else start_length
        prev_level = level
        level = _Level(length, n_buckets, decides=length >= verify_length)
        replies = storage.checkpoint(
            _match_candidate_hashes(
                _emit_candidate_hashes(blocks, prev_level, replies, level), level
            )
        )
        yield level, replies


def _cogroup_messages(blocks: DataFrame, messages: DataFrame) -> PandasCogroupedOps:
    return blocks.groupBy("block").cogroup(messages.groupBy("block"))


def _emit_candidate_hashes(
    blocks: DataFrame, prev_level: _Level | None, replies: DataFrame, level: _Level
) -> DataFrame:
    schema = arrow_schema(_MESSAGE_SCHEMA)

    def emit_candidates(rows: pa.Table, messages: pa.Table) -> pa.Table:
        block = _Block(rows)
        candidates = block.words.left_in_text() >= level.length
        if prev_level:
            is_repeated = np.zeros_like(candidates)
            is_repeated[block.settle(prev_level, messages)[0]] = True
            candidates &= is_repeated & np.roll(
                is_repeated, prev_level.length - level.length
            )
        return (
            pa.table(block.offers(level, candidates), schema=schema)
            if candidates.any()
            else schema.empty_table()
        )

    return _cogroup_messages(blocks, replies).applyInArrow(
        emit_candidates, _MESSAGE_SCHEMA
    )


def _match_candidate_hashes(candidates: DataFrame, level: _Level) -> DataFrame:
    """Flag whether each candidate hash occurs in another block, and whether it occurs there under a smaller ID."""

    def match_bucket(rows: pa.Table) -> pa.Table:
        if rows["bucket"][0].as_py() < 0:
            return rows
        entries = np.frombuffer(b"".join(to_bytes_list(rows["payload"])), level.entry)
        _, group_ids, counts = np.unique(
            entries["key"], return_inverse=True, return_counts=True
        )
        match_flags = np.zeros((len(entries), 2), bool)
        match_flags[:, 0] = counts[group_ids] > 1
        if level.decides:
            match_flags[:, 1] = (
                _min_id_per_group(group_ids, entries["first_id"])[group_ids]
                < entries["first_id"]
            )
        offsets, sizes = _bit_offsets(rows["entries"].to_numpy())
        bits = np.zeros((4 * sizes.sum(), 2), bool)
        bits[offsets] = match_flags
        return rows.drop("payload").append_column(
            "payload", _split_to_binary_array(np.packbits(bits).tobytes(), sizes)
        )

    return candidates.groupBy("bucket").applyInArrow(match_bucket, _MESSAGE_SCHEMA)


def _min_id_per_group(group_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    min_ids = np.full(group_ids.max(initial=-1) + 1, _MAX_ID)
    np.minimum.at(min_ids, group_ids, np.ascontiguousarray(doc_ids))
    return min_ids


class _Block:
    """The documents in one block. A window is identified by the index of its first word."""

    def __init__(self, rows: pa.Table):
        # Sort so word indices are stable across levels; Spark does not guarantee row order within a group.
        self.rows = rows = rows.sort_by("place")
        self.number = rows["block"][0].as_py()
        self.has_text = rows["text"].is_valid().to_pylist()
        self.texts = to_bytes_list(rows["text"])
        self.words = Words(self.texts)
        self.ids = np.repeat(
            rows["doc_id"].cast(pa.int64()).fill_null(_MAX_ID).to_numpy(),
            self.words.counts,
        )

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.words.firsts, word_indices, side="right") - 1

    def offers(self, level: _Level, candidates: np.ndarray) -> list:
        """Build the message columns for a mask of candidate windows. The first row holds the candidate bitmap."""
        windows = np.flatnonzero(candidates)
        bitmap = np.packbits(candidates).tobytes()
        hashes, group_ids = self._distinct(level, windows)
        entries = np.empty(len(hashes), level.entry)
        if level.decides:
            entries["key"][group_ids] = self.words.windows(level.length, seed=1)[
                windows
            ]
            entries["first_id"] = _min_id_per_group(group_ids, self.ids[windows])
        else:
            entries["key"] = hashes
        bucket_ids = ((hashes >> 32) * level.buckets >> 32).astype(np.int64)
        bucket_starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
        buckets = bucket_ids[bucket_starts]
        sizes = np.diff(bucket_starts, append=len(hashes))
        return [
            np.full(1 + len(buckets), self.number),
            np.append(-1 - self.number, buckets),
            np.append(len(candidates), sizes),
            _split_to_binary_array(
                bitmap + entries.tobytes(),
                np.append(len(bitmap), sizes * entries.itemsize),
            ),
        ]

    def settle(
        self, level: _Level, messages: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Decode a level's replies into the windows found in any other document and those found under a smaller ID."""
        if not len(messages):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        messages = messages.sort_by("bucket")
        windows = np.flatnonzero(_unpack_bits(messages[:1]))
        replies = messages[1:]
        is_shared, seen_earlier = (
            _unpack_bits(replies)
            .reshape(-1, 2)[_bit_offsets(replies["entries"].to_numpy())[0]]
            .T
        )
        _, group_ids = self._distinct(level, windows)
        is_local_duplicate = (
            self.ids[windows]
            > _min_id_per_group(group_ids, self.ids[windows])[group_ids]
        )
        is_shared[group_ids[is_local_duplicate]] = True
        return (
            windows[is_shared[group_ids]],
            windows[seen_earlier[group_ids] | is_local_duplicate],
        )

    def without(self, windows: np.ndarray, length: int) -> dict:
        """Return the output columns after removing the words in ``windows`` and their trailing whitespace."""
        words = self.words
        row_indices = self.text_of(windows)
        is_start = (np.diff(row_indices, prepend=-1) > 0) | (
            np.diff(windows, prepend=0) > length
        )
        row_spans = [[] for _ in self.texts]
        for idx, first, last in zip(
            row_indices[is_start],
            windows[is_start].tolist(),
            windows[np.roll(is_start, -1)].tolist(),
        ):
            row_spans[idx].append((first, last + length))
        texts = [
            self._cut(row, spans) if self.has_text[row] else None
            for row, spans in enumerate(row_spans)
        ]
        return {
            "text": pa.array(texts, pa.binary()).view(pa.string()),
            "n_words": words.counts,
            "n_removed": [
                sum(end - first for first, end in spans) for spans in row_spans
            ],
            "removed": [
                [(first - base, end - first) for first, end in spans]
                for base, spans in zip(words.firsts, row_spans)
            ],
        }

    def _cut(self, row: int, spans: list[tuple[int, int]]) -> bytes:
        text = self.texts[row]
        words = self.words
        segments = []
        position = 0
        for first, end in spans:
            segments.append(
                text[position : words.starts[first] - words.text_starts[row]]
            )
            position = (
                words.starts[end] - words.text_starts[row]
                if end < words.firsts[row + 1]
                else len(text)
            )
        return b"".join([*segments, text[position:]])

    def _distinct(
        self, level: _Level, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(self.words.windows(level.length)[windows], return_inverse=True)


def _bit_offsets(entry_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's bit-pair offset and each reply's size in bytes, with replies padded to whole bytes."""
    sizes = (entry_counts + 3) // 4
    padding = 4 * sizes - entry_counts
    return (
        np.arange(entry_counts.sum())
        + np.repeat(np.cumsum(padding) - padding, entry_counts),
        sizes,
    )


def _unpack_bits(messages: pa.Table) -> np.ndarray:
    return np.unpackbits(
        np.frombuffer(b"".join(to_bytes_list(messages["payload"])), np.uint8)
    ).view(bool)


def _split_to_binary_array(data: bytes, sizes: np.ndarray) -> pa.Array:
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
