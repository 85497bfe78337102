"""Test that Merkle root hashes detect equal texts and that applying a tree diff transforms one text into the other."""

import random

from pyspark.sql.functions import col, expr, lit, when

from roadmetrics.llm.merkle import compare_texts, compare_trees, merkle_tree
from tests.llm.corpora import make_dataframe, generate_text, add_conflicting_columns


def compare_text_pairs(spark, pairs: list[tuple]) -> list:
    texts_df = add_conflicting_columns(
        make_dataframe(spark, pairs, "text string, other string"),
        "root",
        "nodes",
        "likeness",
    )
    trees_df = texts_df.withColumns(
        {"one": merkle_tree("text"), "two": merkle_tree("other")}
    )
    tree_diff_df = trees_df.withColumn("found", compare_trees("one", "two"))
    text_diff_df = tree_diff_df.withColumn("both", compare_texts("text", "other"))
    assert all(
        row.both == (row.one.root, [(row.two.root, *row.found)])
        for row in text_diff_df.collect()
    )
    return tree_diff_df.select(
        "text", "other", expr("one.root = two.root AS same_root"), "found.*"
    ).collect()


def test_applying_edits_reconstructs_target_text(spark):
    rng = random.Random(1)
    parts = [
        "\n",
        "\n\n",
        "\r\n",
        ". ",
        " ",
        "。",
        "🙂",
        "same. ",
        *(generate_text(rng, 3) for _ in range(20)),
    ]
    pairs = []
    for _ in range(500):
        target = (source := rng.choices(parts, k=rng.randrange(60))).copy()
        for _ in range(rng.randrange(4)):
            start = rng.randint(0, len(target))
            target[start : start + rng.randrange(5)] = rng.choices(
                parts, k=rng.randrange(4)
            )
        pairs.append(("".join(source), "".join(target)))
    for text, target, same_root, similarity, edits in compare_text_pairs(spark, pairs):
        assert (
            same_root == (text == target) == (similarity == 1) and 0 <= similarity <= 1
        )
        for start, end, target_start, target_end in reversed(edits):
            text = text[:start] + target[target_start:target_end] + text[end:]
        assert text == target


def test_locates_insertion_and_replacement_in_very_long_text(spark):
    rng = random.Random(2)
    first, second = (
        "".join(
            f"{generate_text(rng, 9)}. {generate_text(rng, 9)}.\n" for _ in range(9000)
        )
        for _ in range(2)
    )
    (diff,) = compare_text_pairs(
        spark,
        [(f"{first}{second}Kept. Old.", f"{first}New line\n{second}Kept. Newer.")],
    )
    end = len(first + second) + len("Kept. ")
    assert diff.edits == [
        (len(first), len(first), len(first), len(first) + 9),
        (end, end + 4, end + 9, end + 15),
    ]


def test_handles_null_empty_and_reordered_texts(spark):
    pairs = [(None, ""), (None, ""), ("", "a"), ("a\nb\n", "b\na\n"), ("a", "a ")]
    results = [
        (row.same_root, row.likeness) for row in compare_text_pairs(spark, pairs)
    ]
    assert results == [(True, 1), (True, 1), (False, 0), (False, 0.5), (False, 0)]
    assert compare_text_pairs(spark, []) == []
    trees_df = make_dataframe(spark, [(1, "a")]).select(
        merkle_tree("text").alias("tree")
    )
    assert (
        trees_df.select(compare_trees("tree", when(lit(False), col("tree")))).first()[0]
        is None
    )
