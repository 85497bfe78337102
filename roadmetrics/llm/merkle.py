"""Merkle tree fingerprints for documents: equal root hashes mean equal texts, and differing subtrees locate edits.

The tree levels are root, sections, paragraphs and sentences, so edits can be located even in a
text without line breaks. Sections use content-defined chunking: a section ends at a blank line or
after a paragraph selected by its hash, so an insertion does not shift other section boundaries.

The public functions are column expressions and require no shuffle. Stored trees can be compared
without the original texts.
"""

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from hashlib import blake2b
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from roadmetrics.llm.batches import arrow_schema, texts_of

DIGEST_BYTES = 16
PARAGRAPHS_PER_SECTION = 4

_LEVELS = 3
_SENTENCE_END = re.compile(
    r"[\n.!?。！？](?:(?<=\n)(?:\r?\n)*|(?<=[.!?]) +(?![ \r\n])|(?<=[。！？])(?![\r\n]))"
)
_TREE_SCHEMA = "root string, nodes binary"
_EDITS_TYPE = "array<struct<start: int, end: int, other_start: int, other_end: int>>"
_COMPARISON_SCHEMA = f"likeness double, edits {_EDITS_TYPE}"
_VERSIONS_SCHEMA = f"root string, others array<struct<root: string, likeness: double, edits: {_EDITS_TYPE}>>"

Edit = tuple[int, int, int, int]


class _Level(NamedTuple):
    """The nodes at one tree level. Node ``i`` covers the code points from ``bounds[i]`` to ``bounds[i + 1]``."""

    bounds: list[int]
    digests: list[bytes]


def merkle_tree(text: Column | str) -> Column:
    """Build a text's Merkle tree as a struct of the hex ``root`` hash and the serialized lower-level ``nodes``.

    Every character is hashed, including whitespace. Null is treated as an empty string.
    """
    arrow_type = pa.struct(arrow_schema(_TREE_SCHEMA))

    @arrow_udf(_TREE_SCHEMA)
    def build(texts: pa.Array) -> pa.Array:
        return pa.array([_build_tree(text) for text in texts_of(texts)], arrow_type)

    return build(text)


def compare_trees(tree: Column | str, other: Column | str) -> Column:
    """Diff two trees into a struct of ``likeness`` and ``edits``, descending only where hashes differ.

    Replacing each edit's code points ``start`` to ``end`` with the other text's ``other_start`` to
    ``other_end`` transforms the first text into the second. ``likeness`` is the fraction of both
    texts outside the edits, and is 1 only for equal texts, including empty ones. Returns null if
    either tree is null.
    """
    arrow_type = pa.struct(arrow_schema(_COMPARISON_SCHEMA))

    @arrow_udf(_COMPARISON_SCHEMA)
    def compare(trees: pa.Array, other_trees: pa.Array) -> pa.Array:
        pairs = zip(trees.to_pylist(), other_trees.to_pylist())
        return pa.array(
            [left and right and _diff_trees(left, right) for left, right in pairs],
            arrow_type,
        )

    return compare(tree, other)


def compare_texts(text: Column | str, *others: Column | str) -> Column:
    """Build and compare the trees of several texts in one step, without storing them.

    Returns a struct of the first text's ``root`` and an array ``others``, holding each remaining
    text's ``root``, ``likeness`` and ``edits`` (see ``compare_trees``). Null is treated as an empty string.
    """
    arrow_type = pa.struct(arrow_schema(_VERSIONS_SCHEMA))

    def compare_row(texts: Sequence[str]) -> tuple:
        tree, *other_trees = (
            dict(zip(("root", "nodes"), _build_tree(text))) for text in texts
        )
        return tree["root"], [
            (other["root"], *_diff_trees(tree, other)) for other in other_trees
        ]

    @arrow_udf(_VERSIONS_SCHEMA)
    def compare(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [compare_row(texts) for texts in zip(*map(texts_of, columns))], arrow_type
        )

    return compare(text, *others)


def _digest(level_prefix: bytes, content: bytes) -> bytes:
    return blake2b(level_prefix + content, digest_size=DIGEST_BYTES).digest()


def _build_tree(text: str) -> tuple[str, bytes]:
    bounds = [0, *(match.end() for match in _SENTENCE_END.finditer(text))]
    bounds += [len(text)] * (bounds[-1] < len(text))
    sentences = _Level(
        bounds,
        [_digest(b"0", text[start:end].encode()) for start, end in pairwise(bounds)],
    )
    paragraphs = _build_parent_level(
        b"1", sentences, [text[end - 1] == "\n" for end in bounds[1:]]
    )
    is_section_end = [
        digest[0] % PARAGRAPHS_PER_SECTION == 0
        or text.endswith(("\n\n", "\n\r\n"), 0, end)
        for end, digest in zip(paragraphs.bounds[1:], paragraphs.digests)
    ]
    levels = [
        _build_parent_level(b"2", paragraphs, is_section_end),
        paragraphs,
        sentences,
    ]
    header = [len(level.digests) for level in levels] + [
        bound for level in levels for bound in level.bounds
    ]
    packed = b"".join(
        [
            np.array(header, "<u4").tobytes(),
            *(b"".join(level.digests) for level in levels),
        ]
    )
    return _digest(b"3", b"".join(levels[0].digests)).hex(), packed


def _build_parent_level(
    level_prefix: bytes, children: _Level, is_boundary: Sequence[bool]
) -> _Level:
    splits = [
        0,
        *(
            count
            for count, is_last in enumerate(is_boundary, 1)
            if is_last or count == len(is_boundary)
        ),
    ]
    digests = [
        _digest(level_prefix, b"".join(children.digests[start:end]))
        for start, end in pairwise(splits)
    ]
    return _Level([children.bounds[split] for split in splits], digests)


def _unpack_levels(packed: bytes) -> list[_Level]:
    counts = np.frombuffer(packed, "<u4", _LEVELS).tolist()
    levels = []
    bounds_offset = 4 * _LEVELS
    digests_offset = 4 * (2 * _LEVELS + sum(counts))
    for count in counts:
        bounds = np.frombuffer(packed, "<u4", count + 1, bounds_offset)
        digests = np.frombuffer(packed, f"V{DIGEST_BYTES}", count, digests_offset)
        levels.append(_Level(bounds.tolist(), digests.tolist()))
        bounds_offset = bounds_offset + bounds.nbytes
        digests_offset = digests_offset + digests.nbytes
    return levels


def _diff_trees(tree: dict, other: dict) -> tuple[float, list[Edit]]:
    if tree["root"] == other["root"]:
        return 1.0, []
    levels = _unpack_levels(tree["nodes"])
    other_levels = _unpack_levels(other["nodes"])
    length = levels[0].bounds[-1]
    other_length = other_levels[0].bounds[-1]
    edits = [(0, length, 0, other_length)]
    for level, other_level in zip(levels, other_levels):
        edits = [
            refined
            for edit in edits
            for refined in _refine_edit(level, other_level, edit)
        ]
    changed_length = sum(
        end - start + other_end - other_start
        for start, end, other_start, other_end in edits
    )
    return 1 - changed_length / (length + other_length), edits


def _refine_edit(level: _Level, other: _Level, edit: Edit) -> Iterator[Edit]:
    """Yield the parts of an edit that remain after excluding nodes that match, in order, on both sides."""
    start, end = (bisect_left(level.bounds, offset) for offset in edit[:2])
    other_start, other_end = (bisect_left(other.bounds, offset) for offset in edit[2:])
    positions = defaultdict(list)
    for node in reversed(range(other_start, other_end)):
        positions[other.digests[node]].append(node)
    matches = [
        (node, indices.pop())
        for node in range(start, end)
        if (indices := positions.get(level.digests[node]))
    ]
    for node, other_node in [
        *_longest_increasing_subsequence(matches),
        (end, other_end),
    ]:
        if (start, other_start) != (node, other_node):
            yield level.bounds[start], level.bounds[node], other.bounds[
                other_start
            ], other.bounds[other_node]
        start, other_start = node + 1, other_node + 1


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence of pairs with increasing second elements, using patience sorting."""
    pile_tops, pile_indices = [], []
    for _, value in pairs:
        pile_indices.append(bisect_right(pile_tops, value))
        pile_tops[pile_indices[-1] : pile_indices[-1] + 1] = [value]
    subsequence = []
    for pair, pile_index in zip(reversed(pairs), reversed(pile_indices)):
        if pile_index == len(pile_tops) - 1 - len(subsequence):
            subsequence.append(pair)
    return subsequence[::-1]
