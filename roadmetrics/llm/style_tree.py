"""Main content extraction from web pages using a site style tree (Yi, Liu and Li, 2003).

Each host's DOMs are merged by aggregating on container path. Entropy then separates template from
content: a node whose style and text are constant across pages has low importance. Subtrees that
the markup identifies as boilerplate are also treated as unimportant. This handles hosts with few
pages, as well as reader comments, which vary as much as articles do.

Only hashes and counts are aggregated, so a large host never has to fit in a single task. Nodes are
classified once per *layout* (the set of nodes in a page), and the result is joined back to the pages.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    collect_list,
    expr,
    length,
    lit,
    posexplode,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from roadmetrics.llm.batches import Columns, arrow_schema, map_slices, texts_of
from roadmetrics.llm.dom import ARTICLE, FURNITURE, MAIN, NO_HEADING, Page, signed_hash
from roadmetrics.llm.url_filter import extract_host
from roadmetrics.operators.joins import look_up, salted_left_join
from roadmetrics.storage import checkpoint

# For a node with l styles, presentation contributes 1 - ATTENUATION ** l of its importance, and content the rest.
ATTENUATION = 0.9

# Score multiplier for text that the markup tags as main or article content.
MARKED_ODDS = 8

_FEATURE_COUNTS_SCHEMA = (
    "key bigint, feature bigint, chars int, plain_chars int, pages double, layout bigint, "
    "nodes array<struct<key: bigint, parent: int, continues: int, role: int, heading: int>>"
)
_PARSED_SCHEMA = "page_id bigint, url string, layout bigint, blocks array<struct<node: int, text: string>>"


def extract_main_text(pages: DataFrame, threshold: float = 0.35) -> DataFrame:
    """Extract the article from each row's ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    A subtree is pruned if its importance is below ``threshold`` times that of the page's main node,
    the one with the most informative text. Character references are decoded, whitespace within a
    block is collapsed to a single space, and blocks are joined with newlines. Pages are never truncated.

    Null HTML and boilerplate-only pages yield empty text. A page without a host is treated as its
    own site. Pages with the same host and HTML are counted once, but each gets the extracted text.
    IDs are only passed through, and other columns are ignored.
    """
    pages_df = pages.select(
        col("page_id").cast("bigint"), "url", "html", extract_host("url").alias("host")
    )
    counts_df = checkpoint(
        _count_features(_with_weights(pages_df.select("host", "html")))
    )
    masks_df = _classify_layout_nodes(
        counts_df.filter("layout IS NOT NULL"),
        _build_style_trees(counts_df.filter("layout IS NULL")),
        threshold,
    )

    def parse_batch(batch: pa.RecordBatch) -> Columns:
        parsed_pages = list(_parse_pages(batch))
        blocks = [
            [(block.node, block.text) for block in page.blocks] for page in parsed_pages
        ]
        layouts = [_extract_layout(page)[0] for page in parsed_pages]
        return {
            "page_id": batch["page_id"],
            "url": batch["url"],
            "layout": layouts,
            "blocks": blocks,
        }

    content_blocks = F.filter(
        "blocks", lambda block: substring("kept", block.node + 1, 1) == lit(b"1")
    )
    return (
        look_up(
            map_slices(pages_df, "html", parse_batch, _PARSED_SCHEMA),
            masks_df,
            ["layout"],
        )
        .withColumn("kept", col("kept").cast("binary"))
        .select(
            "page_id",
            "url",
            array_join(content_blocks.getField("text"), "\n").alias("text"),
        )
        .withColumn("n_chars", length("text").cast("bigint"))
    )


def _parse_pages(batch: pa.RecordBatch) -> Iterator[Page]:
    return (
        Page(host or html, html)
        for host, html in zip(texts_of(batch["host"]), texts_of(batch["html"]))
    )


def _extract_layout(page: Page) -> tuple[int, list[tuple]]:
    nodes = [
        (node.key, node.parent, node.continues, node.role, node.heading)
        for node in page.nodes
    ]
    return signed_hash(repr(nodes)), nodes


def _with_weights(pages: DataFrame) -> DataFrame:
    """Add a ``weight`` that sums to 1 across identical pages, matched by hash to avoid grouping on the HTML."""
    hashed_df = pages.withColumn("digest", xxhash64("host", "html"))
    duplicates_df = (
        hashed_df.groupBy("digest")
        .agg(F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    return look_up(hashed_df, duplicates_df, ["digest"], "left").selectExpr(
        "host", "html", "1 / coalesce(copies, 1) AS weight"
    )


def _count_features(pages: DataFrame) -> DataFrame:
    """Emit each batch's layouts and its weighted page counts per node text and node style (``chars`` = 0)."""
    columns = arrow_schema(_FEATURE_COUNTS_SCHEMA).names

    def count_batch_features(batch: pa.RecordBatch) -> Columns:
        feature_counts, layouts = defaultdict(float), {}
        for page, weight in zip(_parse_pages(batch), batch["weight"].to_pylist()):
            styles = [
                (node.key, signed_hash(repr(node.style)), 0, 0) for node in page.nodes
            ]
            texts = {
                (page.nodes[idx].key, signed_hash(text), len(text), n_plain)
                for idx, text, n_plain in page.blocks
            }
            for feature in (*styles, *texts):
                feature_counts[feature] += weight
            layouts.update([_extract_layout(page)])
        feature_rows = [
            (*feature, count, None, None) for feature, count in feature_counts.items()
        ]
        return dict(
            zip(
                columns,
                zip(
                    *feature_rows, *((None,) * 5 + layout for layout in layouts.items())
                ),
            )
        )

    return map_slices(pages, "html", count_batch_features, _FEATURE_COUNTS_SCHEMA)


def _build_style_trees(features: DataFrame) -> DataFrame:
    """Build the site style trees: one row per node, with the aggregates needed for style and text entropy."""
    return (
        features.groupBy("key", "feature", "chars")
        .agg(
            expr("greatest(bigint(round(sum(pages))), 1) AS pages"),
            F.max("plain_chars").alias("plain_chars"),
        )
        .groupBy("key")
        .agg(
            expr("count_if(chars = 0) AS styles"),
            expr("sum(pages) FILTER (WHERE chars = 0) AS pages"),
            expr("sum(pages * ln(pages)) FILTER (WHERE chars = 0) AS style_order"),
            expr("sum(chars) AS chars"),
            expr("sum(plain_chars) AS plain_chars"),
            expr("sum(plain_chars * ln(pages)) AS text_spread"),
            expr("sum(chars * pages) AS chars_on_pages"),
        )
    )


def _classify_layout_nodes(
    layouts: DataFrame, tree: DataFrame, threshold: float
) -> DataFrame:
    """Return a mask string for each layout, with ``1`` for every node whose text is retained."""

    @arrow_udf("string")
    def classify_nodes(column: pa.Array) -> pa.Array:
        masks = (_main_content_mask(nodes.as_py(), threshold) for nodes in column)
        return pa.array(
            ["".join("01"[keep] for keep in mask) for mask in masks], pa.string()
        )

    nodes = (
        layouts.dropDuplicates(["layout"])
        .select("layout", posexplode("nodes").alias("number", "node"))
        .withColumn("key", col("node.key"))
    )
    # Salt the skewed join: all of a host's layouts share its top nodes, and a large host may have one layout per page.
    return (
        salted_left_join(nodes, tree, "key", spread_by="layout")
        .groupBy("layout")
        .agg(collect_list(struct("number", "node.*", *tree.columns[1:])).alias("nodes"))
        .select("layout", classify_nodes(sort_array("nodes")).alias("kept"))
    )


def _content_importance(node: dict, n_site_pages: int) -> float:
    """Return 1 minus the mean entropy of the node's texts across the site's pages. Links count as uninformative."""
    weighted_entropy = (
        node["text_spread"] / math.log(n_site_pages) if n_site_pages > 1 else 0
    )
    return max(
        round((node["plain_chars"] - weighted_entropy) / max(node["chars"], 1), 9), 0
    )


def _blend_style_entropy(node: dict, content_score: float) -> float:
    """Return a weighted average of ``content_score`` and the node's style entropy across pages containing it."""
    n_pages = node["pages"]
    weight = ATTENUATION ** node["styles"]
    style_entropy = (
        round(1 - node["style_order"] / (n_pages * math.log(n_pages)), 9)
        if n_pages > 1
        else 1
    )
    return (1 - weight) * style_entropy + weight * content_score


def _main_content_mask(nodes: Sequence[dict], threshold: float) -> list[bool]:
    """Return a mask of the nodes that are inside the article and outside any pruned subtree."""
    parents = [node["parent"] for node in nodes]
    boilerplate = _propagate_to_descendants(
        parents, [node["role"] == FURNITURE for node in nodes]
    )
    tagged = _propagate_to_descendants(
        parents, [node["role"] in (MAIN, ARTICLE) for node in nodes]
    )
    sizes = [
        0 if excluded else node["chars_on_pages"] / node["pages"]
        for node, excluded in zip(nodes, boilerplate)
    ]
    scores = [_content_importance(node, nodes[0]["pages"]) for node in nodes]
    # The smoothing constant falls back to ranking by size when no text varies, e.g. across copies of one page.
    main_idx = max(
        range(len(nodes)),
        key=lambda i: sizes[i] * (scores[i] + 0.05) * MARKED_ODDS ** tagged[i],
    )

    subtree_sizes = sizes.copy()
    weighted_scores = [size * importance for size, importance in zip(sizes, scores)]
    main_path = _path_to_root(parents, main_idx)
    prune_mask = boilerplate.copy()
    for i in reversed(range(1, len(nodes))):
        importance = _blend_style_entropy(
            nodes[i], weighted_scores[i] / max(subtree_sizes[i], 1e-9)
        )
        prune_mask[i] |= (
            importance < threshold * scores[main_idx] and i not in main_path
        )
        subtree_sizes[parents[i]] += subtree_sizes[i]
        weighted_scores[parents[i]] += subtree_sizes[i] * importance
    keep_mask = [
        not pruned
        and (
            i == main_idx
            or _blend_style_entropy(nodes[i], scores[i]) >= threshold * scores[main_idx]
        )
        for i, pruned in enumerate(_propagate_to_descendants(parents, prune_mask))
    ]
    return [
        keep and inside
        for keep, inside in zip(
            keep_mask, _article_mask(nodes, parents, main_path, keep_mask)
        )
    ]


def _article_mask(
    nodes: Sequence[dict],
    parents: list[int],
    main_path: set[int],
    keep_mask: list[bool],
) -> list[bool]:
    """Return a mask of the tagged article that contains the main node.

    Falls back to the smallest subtree containing the main node and the highest-level headings.
    """
    top_level = min(
        (node["heading"] for node, keep in zip(nodes, keep_mask) if keep),
        default=NO_HEADING,
    )
    titles = {
        i
        for i, node in enumerate(nodes)
        if keep_mask[i] and node["heading"] == top_level != NO_HEADING
    }
    common_ancestors = []
    for i, parent in enumerate(parents):
        common_ancestors.append(i if i in main_path else common_ancestors[parent])
    article_tags, main_tags = (
        [i for i in main_path if nodes[i]["role"] == role] for role in (ARTICLE, MAIN)
    )
    root = min(
        article_tags,
        default=max(
            [min((common_ancestors[i] for i in titles), default=0), *main_tags]
        ),
    )
    # An article may span several containers with the same name.
    parts = [node["continues"] == nodes[root]["continues"] for node in nodes]
    return [
        inside or top_level == 1 and i in titles
        for i, inside in enumerate(_propagate_to_descendants(parents, parts))
    ]


def _propagate_to_descendants(parents: list[int], flags: list[bool]) -> list[bool]:
    """Propagate each set flag to all of the node's descendants."""
    propagated = list(flags)
    for i in range(1, len(parents)):
        propagated[i] |= propagated[parents[i]]
    return propagated


def _path_to_root(parents: list[int], node_idx: int) -> set[int]:
    """Return the indices of a node and all its ancestors."""
    path = set()
    while node_idx >= 0:
        path.add(node_idx)
        node_idx = parents[node_idx]
    return path
