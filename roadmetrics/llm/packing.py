"""Tokenize documents and pack them into training sequences, splitting only those that do not fit.

Pieces are hash-partitioned evenly into shards, regardless of source or text, and each shard is
packed using bin completion. Every shard reflects the corpus's length distribution, so packing
shards independently wastes less than one sequence per shard.
"""

import math
import os
import struct
from collections import defaultdict
from collections.abc import Iterator, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from roadmetrics.llm.batches import (
    arrow_schema,
    to_bytes_list,
    passthrough_columns,
    slice_batches,
)
from roadmetrics.llm.bin_completion import complete_bins

PIECES_PER_SHARD = 8192
STEPS_PER_PIECE = 12

_MIN_STEPS = 20_000
_BYTES_PER_TOKEN = 4
_KNOWN_WORDS, _KNOWN_WORD_BYTES = 690_000, 40
_TEXTS_PER_BATCH = 256
_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    eos_id: int = 0,
    word_by_word: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split the result into pieces of ``capacity`` tokens.

    Only a document's last piece may be shorter. Returns ``doc_id``, the zero-based ``piece`` index,
    ``start`` and ``length`` in tokens, and ``ids`` as little-endian unsigned 32-bit integers. Other
    columns are ignored. A null or empty text yields only the EOS id, special token strings are
    treated as plain text, and rows with null or duplicate ids are tokenized like any other.

    ``word_by_word`` requires a tokenizer that drops whitespace. It caches encoded words, which
    produces the same ids several times faster.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    definition = Path(tokenizer_path).read_text("utf-8")
    if word_by_word and not _drops_white_space(Tokenizer.from_str(definition)):
        raise ValueError(
            "this tokenizer keeps white space, so it cannot encode word by word"
        )
    broadcast = documents.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )
    schema = arrow_schema(_PIECE_SCHEMA)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so the encoder and its word cache are reused too.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = _Encoder(broadcast.value["definition"])
        encode = (
            broadcast.value["encoder"].by_words
            if word_by_word
            else broadcast.value["encoder"].whole
        )
        for batch in slice_batches(batches, "text"):
            pieces = []
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encode(to_bytes_list(batch["text"]))
            ):
                token_bytes = ids + eos_id.to_bytes(4, "little")
                for start in range(0, len(token_bytes) // 4, capacity):
                    piece_bytes = token_bytes[4 * start : 4 * (start + capacity)]
                    pieces.append(
                        (
                            doc_id,
                            start // capacity,
                            start,
                            len(piece_bytes) // 4,
                            piece_bytes,
                        )
                    )
            yield pa.record_batch(list(zip(*pieces)), schema=schema)

    return documents.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        tokenize_batches, _PIECE_SCHEMA
    )


def estimate_shard_count(
    documents: DataFrame, capacity: int = 2048, pieces_per_shard: int = PIECES_PER_SHARD
) -> int:
    """Estimate the number of shards needed from the texts' byte lengths, without tokenizing them."""
    piece_count = 1 + floor(
        coalesce(octet_length("text"), lit(0)) / (_BYTES_PER_TOKEN * capacity)
    )
    return math.ceil(
        (documents.agg(F.sum(piece_count)).first()[0] or 1) / pieces_per_shard
    )


def pack_pieces(
    pieces: DataFrame,
    shards: int,
    capacity: int = 2048,
    steps_per_piece: int = STEPS_PER_PIECE,
) -> DataFrame:
    """Assign each row from ``tokenize_into_pieces`` a ``sequence_id`` and an ``offset``, contiguous from 0.

    A shard never uses more sequences than best-fit packing would. Its search stops at the lower
    bound or after ``steps_per_piece`` steps per piece; every piece is assigned either way. The
    result is independent of row order: ties in length are broken by ``doc_id`` and ``piece``, and
    duplicate rows are assigned separately. Both new columns are null if the length is null or
    outside 1 to ``capacity``. Other columns pass through unless their names collide with the new ones.
    """
    row_struct = F.struct(
        *passthrough_columns(pieces, ["sequence_id", "offset"])
    ).alias("row")
    shard = pmod(xxhash64("doc_id", "piece"), lit(shards)).alias("shard")
    sharded = pieces.select("doc_id", "piece", "length", shard, row_struct)
    schema = (
        StructType([sharded.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )

    def pack_shard(table: pa.Table) -> pa.Table:
        rows_by_length = defaultdict(list)
        lengths = table["length"].to_pylist()
        for row in pc.sort_indices(
            table, [("doc_id", "descending"), ("piece", "descending")]
        ).to_pylist():
            if 0 < (lengths[row] or 0) <= capacity:
                rows_by_length[lengths[row]].append(row)
        partial_lengths = [
            length
            for length, rows in rows_by_length.items()
            if length < capacity
            for _ in rows
        ]
        bins = complete_bins(
            partial_lengths,
            capacity,
            max(_MIN_STEPS, steps_per_piece * len(partial_lengths)),
        )
        seq_ids = [None] * len(table)
        offsets = [None] * len(table)
        for seq_id, bin_lengths in enumerate(
            bins + [[capacity]] * len(rows_by_length[capacity]),
            table["shard"][0].as_py() << 32,
        ):
            offset = 0
            for length in bin_lengths:
                row = rows_by_length[length].pop()
                seq_ids[row], offsets[row], offset = seq_id, offset, offset + length
        return pa.table([table["row"], seq_ids, offsets], schema=arrow_schema(schema))

    # The search is CPU-heavy relative to its input size, so AQE must not coalesce the shards into one task.
    packed = (
        sharded.repartition(shards, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, schema)
    )
    return packed.select("row.*", "sequence_id", "offset")


def _drops_white_space(tokenizer: Tokenizer) -> bool:
    words = ["One", "word,", "2", "'s", "!"]
    full_text, *per_word = tokenizer.encode_batch(
        [" One word,\n2 \t's\r\n!\v\f", *words], add_special_tokens=False
    )
    return full_text.ids == [
        token_id for encoding in per_word for token_id in encoding.ids
    ]


class _Encoder:
    """Encodes UTF-8 texts as serialized token ids."""

    def __init__(self, definition: str):
        # Disable parallelism: a task has one core, and each tokenizer thread would keep its own cache.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}

    def whole(self, texts: Sequence[bytes]) -> Iterator[bytes]:
        for start in range(0, len(texts), _TEXTS_PER_BATCH):
            decoded = [
                text.decode(errors="replace")
                for text in texts[start : start + _TEXTS_PER_BATCH]
            ]
            for encoding in self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            ):
                yield struct.pack(f"<{len(encoding)}I", *encoding.ids)

    def by_words(self, texts: Sequence[bytes]) -> list[bytes]:
        word_lists = pc.ascii_split_whitespace(
            pa.array(texts, pa.binary()).view(pa.string())
        )
        words = word_lists.flatten().dictionary_encode()
        distinct_words = to_bytes_list(words.dictionary)
        ids = list(map(self._known.get, distinct_words))
        cache_misses = [i for i, cached in enumerate(ids) if cached is None]
        for i, encoded in zip(
            cache_misses, self.whole([distinct_words[i] for i in cache_misses])
        ):
            ids[i] = encoded
            # Frequent words appear early, so a full cache does not need eviction.
            if (
                len(self._known) < _KNOWN_WORDS
                and len(distinct_words[i]) <= _KNOWN_WORD_BYTES
            ):
                self._known[distinct_words[i]] = encoded
        ids_per_word = pa.array(ids, pa.binary()).take(words.indices)
        return to_bytes_list(
            pc.binary_join(
                pa.ListArray.from_arrays(word_lists.offsets, ids_per_word), b""
            )
        )
