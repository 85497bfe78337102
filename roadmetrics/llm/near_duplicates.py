"""Near-duplicate detection using a chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each tree node samples a few MinHash positions per branch, and on every branch a document is routed
to the child keyed by its values at those positions. Similar documents therefore collide on some
path, while dissimilar ones are separated. A node becomes a leaf once it is small, or so dense that
splitting no longer saves comparisons. Leaves are compared exhaustively on full shingle sets, and
independent trees raise recall to the target.

Candidate pairs are never materialized as rows. Identical sets are deduplicated before the trees
are built, and comparisons emit only edges that connect separate components.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, ceil, col, expr, first, struct

from roadmetrics.llm.batches import Columns, arrow_schema, to_bytes_list, map_slices
from roadmetrics.llm.shingles import (
    MINHASH_PERMUTATIONS,
    MINHASH_VALUE_BYTES,
    ShingleSetComparison,
    minhash_signature,
    shingle_sets,
)
from roadmetrics.operators.graphs import find_component_roots
from roadmetrics.operators.joins import look_up, salted_left_join
from roadmetrics.storage import checkpoint

# Approximate number of shingles on each side of a comparison; each document adds an overhead of ROW_SHINGLES.
TILE_SHINGLES = 250_000
ROW_SHINGLES = 128

_SKETCH_SCHEMA = "doc_id bigint, n_shingles bigint, set_digest binary, tokens binary"
_COMPARED_SCHEMA = (
    "pivot bigint, doc_id bigint, root bigint, n_shingles bigint, difference binary"
)
_LINK_SCHEMA = "node bigint, root bigint"


@dataclass(frozen=True)
class Forest:
    """Forest parameters: the number of trees, branches per node, and MinHash values sampled per branch."""

    trees: int
    branches: int
    tokens: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, depth: int = 3) -> "Forest":
        """Return the smallest forest where a pair at ``threshold`` collides at ``depth`` with probability ``recall``.

        Such a pair shares more than one child on average, so deeper levels lose little additional recall.
        """
        if not (0.2 <= threshold <= 1 and 0 < recall <= 1 - 1e-9):
            raise ValueError(
                "the threshold must lie between 0.2 and 1, and the recall below 1"
            )
        tokens = max(
            (length for length in range(1, 9) if threshold**length >= 0.4), default=1
        )
        branches = math.ceil(1.6 / threshold**tokens)
        match_counts = np.arange(MINHASH_PERMUTATIONS + 1)
        binomial_coeffs = np.array(
            [math.comb(MINHASH_PERMUTATIONS, k) for k in match_counts], float
        )
        pmf = (
            binomial_coeffs
            * threshold**match_counts
            * (1 - threshold) ** (MINHASH_PERMUTATIONS - match_counts)
        )
        miss_prob = np.zeros(len(match_counts))
        for _ in range(depth):
            miss_prob = (
                1 - (match_counts / MINHASH_PERMUTATIONS) ** tokens * (1 - miss_prob)
            ) ** branches
        return cls(
            next(trees for trees in count(1) if pmf @ miss_prob**trees <= 1 - recall),
            branches,
            tokens,
        )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    leaf_size: int = 256,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Group documents into connected components, linking pairs with Jaccard similarity of at least ``threshold``.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    the component) and ``kept`` (true for that document). Other columns are ignored. Every edge is
    verified on the full sets of 64-bit shingle hashes of the whole texts; see ``shingle_sets``.

    A null, empty or blank text never matches. Neither does a row with a null id, which gets a null
    component and is kept. Rows with the same id and text get the same result.
    """
    forest = Forest.for_recall(threshold, recall)
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    texts = documents.select(col("doc_id").cast("bigint"), "text")
    sketches = checkpoint(_compute_sketches(texts, shingle_words))
    distinct_sets = checkpoint(
        sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("set_digest", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"), first("tokens").alias("tokens"))
    )
    leaves = _build_forest_leaves(distinct_sets.drop("set_digest"), forest, leaf_size)
    compared = checkpoint(
        _compare_in_parts(texts, leaves, shingle_words, exact_threshold, tile_shingles)
    )
    roots = find_component_roots(
        compared.filter("doc_id != root")
        .selectExpr("doc_id AS node", "root")
        .distinct()
    )
    cross_part_edges = checkpoint(
        _compare_across_parts(compared, roots, exact_threshold, tile_shingles)
    )
    if not cross_part_edges.isEmpty():
        roots = find_component_roots(roots.unionByName(cross_part_edges).distinct())

    components = (
        distinct_sets.selectExpr("set_digest", "doc_id AS node")
        .join(roots, "node", "left")
        .selectExpr("set_digest", "coalesce(root, node) AS root")
    )
    return (
        salted_left_join(sketches, components, "set_digest", spread_by="doc_id")
        .selectExpr(
            "doc_id",
            "n_shingles",
            "nvl2(doc_id, coalesce(root, doc_id), NULL) AS component_id",
        )
        .withColumn("kept", expr("doc_id <=> component_id"))
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the documents that ``near_duplicate_groups`` marks as kept, with all their columns.

    Rows sharing an id are kept or dropped together, and a kept id retains one row per distinct text.
    Rows with a null id are always kept, and a text without words is never a near-duplicate.
    """
    duplicate_ids = checkpoint(
        near_duplicate_groups(documents, shingle_words, threshold)
        .groupBy("doc_id")
        .agg(bool_or("kept").alias("kept"), F.count("doc_id").alias("copies"))
        .filter("NOT kept OR copies > 1")
    )
    unique = look_up(documents, duplicate_ids.select("doc_id"), ["doc_id"], "left_anti")
    kept_ids = duplicate_ids.filter("kept").select("doc_id")
    if kept_ids.isEmpty():
        return unique
    return unique.unionByName(
        look_up(documents, kept_ids, ["doc_id"], "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _compute_sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        sets = shingle_sets(to_bytes_list(batch["text"]), shingle_words)
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": [len(shingles) for shingles in sets],
            "set_digest": [
                xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
            ],
            "tokens": [minhash_signature(shingles) for shingles in sets],
        }

    return map_slices(texts, "text", sketch_batch, _SKETCH_SCHEMA)


def _build_forest_leaves(
    sketches: DataFrame, forest: Forest, leaf_size: int
) -> DataFrame:
    """Build all trees level by level and return the documents in each leaf, keyed by the leaf's ``pivot``.

    The pivot is the smallest id in the leaf. Most trees produce similar leaves, so merging leaves
    that share a pivot means a text is fetched a few times rather than once per tree.
    """
    paths = sketches.selectExpr(
        "*", f"explode(sequence(1L, {forest.trees})) AS node", "double('inf') AS size"
    )
    leaves = []
    while True:
        children = _expand_paths(paths, forest)
        nodes = children.groupBy("node").agg(
            F.count("*").alias("size"), F.min("doc_id").alias("pivot")
        )
        is_leaf = f"size <= {leaf_size} OR {forest.branches} * pow(size / parent_size, 2) >= 1"
        level = checkpoint(
            look_up(children, nodes.filter("size > 1"), ["node"]).withColumn(
                "is_leaf", expr(is_leaf)
            )
        )
        leaves.append(
            level.filter("is_leaf").selectExpr(
                "pivot", "doc_id", "n_shingles", f"size > {leaf_size} dense"
            )
        )
        internal_nodes = level.filter("NOT is_leaf").select(
            "doc_id", "n_shingles", "node", "size"
        )
        if internal_nodes.isEmpty():
            return _merge_dense_leaves(
                checkpoint(reduce(DataFrame.union, leaves).distinct())
            )
        sketches = checkpoint(
            look_up(
                sketches,
                internal_nodes.select("doc_id").distinct(),
                ["doc_id"],
                "left_semi",
            )
        )
        paths = internal_nodes.join(sketches, ["doc_id", "n_shingles"])


def _merge_dense_leaves(leaves: DataFrame) -> DataFrame:
    """Merge a dense leaf into another that contains its pivot, as both mostly cover the same large cluster."""
    targets = leaves.filter("dense").groupBy("doc_id").agg(F.min("pivot").alias("home"))
    # Only a leaf that is not itself reassigned can be a merge target, so every leaf still contains its pivot.
    remap = targets.join(
        targets.filter("doc_id = home").select("home"), "home"
    ).selectExpr("doc_id AS pivot", "home")
    joined = look_up(leaves, remap.filter("pivot != home"), ["pivot"], "left")
    return checkpoint(
        joined.selectExpr(
            "IF(dense, nvl(home, pivot), pivot) pivot", "doc_id", "n_shingles"
        ).distinct()
    )


def _expand_paths(paths: DataFrame, forest: Forest) -> DataFrame:
    positions = (
        f"int(pmod(xxhash64(node, branch, {i}), {MINHASH_PERMUTATIONS}))"
        for i in range(forest.tokens)
    )
    sampled = ", ".join(
        f"substring(tokens, 1 + {MINHASH_VALUE_BYTES} * {pos}, {MINHASH_VALUE_BYTES})"
        for pos in positions
    )
    return paths.selectExpr(
        "*", f"explode(sequence(1, {forest.branches})) AS branch"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        f"xxhash64(node, branch, {sampled}) AS node",
        "size AS parent_size",
    )


def _compare_in_parts(
    texts: DataFrame,
    leaves: DataFrame,
    shingle_words: int,
    threshold: Fraction,
    tile_size: int,
) -> DataFrame:
    """Label each document with ``root``, the smallest id it is connected to within its leaf partition.

    A leaf too large for one task is hash-partitioned, with the pivot replicated to every partition.
    Its rows retain their symmetric ``difference`` from the pivot's set for the cross-partition comparison.
    """
    schema = arrow_schema(_COMPARED_SCHEMA)

    def compare_partition(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        sets = shingle_sets(to_bytes_list(table["text"]), shingle_words)
        ids = table["doc_id"].to_numpy()
        sizes = np.array([len(shingles) for shingles in sets])
        differences = [
            np.setxor1d(shingles, sets[0], assume_unique=True) for shingles in sets
        ]
        comparison = ShingleSetComparison(differences, sizes, ids, threshold)
        for row in np.flatnonzero(sizes):
            # Documents already connected to the pivot do not need to be compared with each other.
            if ids[row] == ids[0] or comparison.labels[row] != ids[0]:
                comparison.link(row)
        is_split = table["parts"][0].as_py() > 1
        serialized_diffs = [
            diff.tobytes() if is_split and size else None
            for diff, size in zip(differences, sizes)
        ]
        return pa.table(
            [table["pivot"], ids, comparison.labels, sizes, serialized_diffs],
            schema=schema,
        )

    parts = leaves.groupBy("pivot").agg(
        ceil(F.sum(col("n_shingles") + ROW_SHINGLES) / tile_size).alias("parts")
    )
    part_ids = "IF(doc_id = pivot, sequence(0L, parts - 1), array(pmod(xxhash64(pivot, doc_id), parts)))"
    assignments = look_up(leaves, parts, ["pivot"]).selectExpr(
        "doc_id", "pivot", "parts", f"explode({part_ids}) AS part"
    )
    return (
        look_up(texts, assignments, ["doc_id"])
        .groupBy("pivot", "part")
        .applyInArrow(compare_partition, _COMPARED_SCHEMA)
    )


def _compare_across_parts(
    compared: DataFrame, roots: DataFrame, threshold: Fraction, tile_size: int
) -> DataFrame:
    """Find edges between components that were missed because a leaf was partitioned.

    Any such edge involves a document outside the leaf's largest component. Only those documents are
    probed against the whole leaf, tile by tile, so a large cluster is never compared with itself.
    """
    schema = arrow_schema(_LINK_SCHEMA)

    def compare_tile(table: pa.Table) -> pa.Table:
        labels = table["label"].to_numpy()
        differences = [
            np.frombuffer(diff, np.uint64) for diff in table["difference"].to_pylist()
        ]
        comparison = ShingleSetComparison(
            differences, table["n_shingles"].to_numpy(), labels, threshold
        )
        for row in np.flatnonzero(table["probes"].to_numpy()):
            comparison.link(row)
        edges = np.unique(
            np.stack([labels, comparison.labels])[:, labels != comparison.labels],
            axis=1,
        )
        return pa.table(list(edges), schema=schema)

    members = checkpoint(
        compared.filter("difference IS NOT NULL")
        .drop("root")
        .join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .selectExpr(
            "pivot",
            "doc_id",
            "coalesce(root, doc_id) AS label",
            "n_shingles",
            "difference",
        )
    )
    weights = members.groupBy("pivot", "label").agg(
        F.sum(F.length("difference") / 8 + ROW_SHINGLES).alias("weight")
    )
    tiling = weights.groupBy("pivot").agg(
        F.max(struct("weight", "label")).label.alias("largest"),
        ceil((F.sum("weight") - F.max("weight")) / tile_size).alias("down"),
        ceil(F.sum("weight") / tile_size).alias("across"),
    )
    tiled = members.join(tiling.filter("down > 0"), "pivot")
    hashed = "pmod(xxhash64(doc_id), {})"
    replicated = "explode(sequence(0L, {} - 1))"

    def assign_tiles(
        df: DataFrame, is_probe: bool, row_template: str, col_template: str
    ) -> DataFrame:
        tile_exprs = [
            f"{row_template.format('down')} AS down",
            f"{col_template.format('across')} AS across",
        ]
        return df.selectExpr(
            "pivot",
            "label",
            "n_shingles",
            "difference",
            f"{is_probe} AS probes",
            *tile_exprs,
        )

    tiles = assign_tiles(
        tiled.filter("label != largest"), True, hashed, replicated
    ).union(assign_tiles(tiled, False, replicated, hashed))
    return tiles.groupBy("pivot", "down", "across").applyInArrow(
        compare_tile, _LINK_SCHEMA
    )
