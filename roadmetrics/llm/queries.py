"""Predefined queries that apply each operator to a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, regexp_replace, sha2, trim

from roadmetrics.llm import (
    bpe,
    language,
    near_duplicates,
    packing,
    pivot_search,
    style_tree,
    substrings,
)
from roadmetrics.llm.tables import load_corpus_table, tokenizer_file
from roadmetrics.llm.url_filter import ALLOW, BLOCK, Rule, judge_urls

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    return style_tree.extract_main_text(load_corpus_table(spark, data_dir, "pages"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a Jaccard similarity threshold of 0.85."""
    documents = load_corpus_table(spark, data_dir, "documents")
    return near_duplicates.near_duplicate_groups(
        documents, shingle_words=3, threshold=0.85
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    documents = load_corpus_table(spark, data_dir, "documents")
    pieces = packing.tokenize_into_pieces(
        documents, tokenizer_file(WORD_TOKENIZER), word_by_word=True
    )
    checksums = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_pieces(checksums, packing.estimate_shard_count(documents))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked ``held_out`` from model training."""
    documents = load_corpus_table(spark, data_dir, "documents")
    split_df = documents.withColumn(
        "held_out", crc32(col("doc_id").cast("string")) % 4 == 2
    )
    model = language.fit_language_model(split_df.filter("NOT held_out"))
    return language.identify_language(split_df, model).select(
        "doc_id", "held_out", "language.*"
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents and return word counts and a digest of the remaining text."""
    documents = load_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"[\t-\r][ \t-\r]*| [ \t-\r]+", " ")
    )
    return substrings.remove_repeated_passages(documents, min_words=13).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and the decoded bytes."""
    ranks = bpe.load_ranks(tokenizer_file(BYTE_RANKS))
    documents = load_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.encode_texts(documents, ranks, round_trip=True).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by rule, falling back to keyword matching."""
    verdicts = judge_urls(
        load_corpus_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "strict_hits", "soft_hits"
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding whose id is divisible by 50, return the top five other embeddings by inner product."""
    vectors = pivot_search.quantize(load_corpus_table(spark, data_dir, "embeddings"))
    return pivot_search.search(
        pivot_search.build_index(vectors), vectors.filter("vec_id % 50 = 0"), k=5
    )
