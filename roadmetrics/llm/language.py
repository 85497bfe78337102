"""Language identification using kernel ridge regression with a blended-spectrum presence kernel.

The kernel counts the distinct character n-grams, up to a maximum length, that two texts share,
normalized so that identical texts score 1. A Nystroem approximation restricts the solution to the
span of a set of landmark texts, so training only needs to sum small matrices over the examples.
A one-vs-rest regression is fitted for each language.
"""

import math
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    row_number,
    struct,
    xxhash64,
)

from roadmetrics.llm.batches import Columns, map_slices, texts_of
from roadmetrics.operators.joins import look_up
from roadmetrics.storage import checkpoint

UNDETERMINED = "und"

# N-grams are hashed to this many bits, which bounds the model size regardless of writing system.
NGRAM_HASH_BITS = 17
MAX_LANDMARKS = 1024

# Texts are scored in chunks of at most this length, so their n-grams do not saturate the hash space.
CHUNK_CHARS = 4096

_FIT_TASKS = 8
_TEXTS_PER_BATCH = 64
_HAS_LETTER = r"\p{L}"
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    The regression outputs for texts X are ``k(X, landmarks) @ coefficients``. The kernel is itself a
    product of presence matrices, so ``weights`` stores ``landmarks.T @ coefficients``, with one row
    per landmark n-gram in ``grams``. Scoring a batch then takes a single matrix multiplication.
    """

    languages: tuple[str, ...]
    max_gram: int
    grams: np.ndarray
    weights: np.ndarray

    def predict(self, texts: Sequence[str]) -> tuple[list[str], np.ndarray]:
        """Return each text's predicted language and score, using a length-weighted average over its chunks."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        outputs, scores = np.zeros((2, len(texts), len(self.languages)))
        has_letter = np.zeros(len(texts), bool)
        chunks = (
            (index, *chunk)
            for index, text in enumerate(texts)
            for chunk in _chunk_spectra(text, self.max_gram)
        )
        while batch := list(islice(chunks, _TEXTS_PER_BATCH)):
            text_indices, chunk_weights, spectra = map(list, zip(*batch))
            has_letter[text_indices] = True
            for total, chunk_values in zip((outputs, scores), self._judge(spectra)):
                np.add.at(
                    total, text_indices, np.array(chunk_weights)[:, None] * chunk_values
                )
        best_indices = outputs.argmax(axis=1)
        predictions = [
            self.languages[index] if is_scored else UNDETERMINED
            for index, is_scored in zip(best_indices, has_letter)
        ]
        return predictions, np.minimum(scores[np.arange(len(texts)), best_indices], 1)

    def _judge(self, spectra: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the regression outputs and scores, with one row per spectrum and one column per language."""
        presence, ngram_counts = _presence_matrix(spectra, self.grams)
        outputs = presence @ self.weights
        positive_outputs = np.maximum(outputs, 0).astype(float)
        shares = positive_outputs / np.maximum(
            positive_outputs.sum(axis=1, keepdims=True), np.finfo(float).tiny
        )
        # Correct for hash collisions between out-of-vocabulary n-grams and known ones.
        oov_rate = (1 - presence.sum(axis=1) / ngram_counts) / max(
            1 - len(self.grams) / 2**NGRAM_HASH_BITS, 0.01
        )
        return (
            outputs / np.sqrt(ngram_counts)[:, None],
            shares * np.maximum(1 - oov_rate, 0)[:, None],
        )


def spectrum(text: str, max_gram: int) -> np.ndarray:
    """Return the text's hashed n-gram presence vector, after lowercasing and collapsing non-letter runs to a space."""
    return _hash_ngrams(_normalized_code_points(text), max_gram)


def fit_language_model(
    labelled_df: DataFrame,
    examples_per_language: int = 1500,
    landmarks_per_language: int = 96,
    max_gram: int = 4,
    ridge: float = 0.1,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, sampling up to ``examples_per_language`` distinct texts per language.

    Sampling is hash-based, so it is unaffected by row order or duplicates. Rows with no label or no
    letters are ignored. If no rows remain, the returned model has no languages.
    """
    examples_df = checkpoint(
        _sample_per_language(labelled_df, examples_per_language).repartition(_FIT_TASKS)
    )

    def pack_spectra(batch: pa.RecordBatch) -> Columns:
        spectra = [
            np.packbits(spectrum(text, max_gram)).tobytes()
            for text in texts_of(batch["text"])
        ]
        return {"place": batch["place"], "lang": batch["lang"], "spectrum": spectra}

    candidates_df = examples_df.filter(col("place") <= landmarks_per_language)
    packed_df = map_slices(
        candidates_df, "text", pack_spectra, "place int, lang string, spectrum binary"
    )
    landmark_rows = packed_df.orderBy("place", "lang").take(MAX_LANDMARKS + 1)
    if len(landmark_rows) > MAX_LANDMARKS and landmark_rows.pop().place == 1:
        raise ValueError(f"there are more than {MAX_LANDMARKS} languages")
    languages = tuple(sorted({row.lang for row in landmark_rows}))
    if not languages:
        return LanguageModel(
            (), max_gram, np.empty(0, np.intp), np.empty((0, 0), np.float32)
        )

    landmarks = _Landmarks(
        np.stack([np.frombuffer(row.spectrum, np.uint8) for row in landmark_rows])
    )
    moments = _compute_normal_equations(examples_df, landmarks, languages, max_gram)
    # Whitening with the landmark kernel matrix reduces the problem to ordinary ridge regression.
    eigenvalues, eigenvectors = np.linalg.eigh(landmarks.own_kernel())
    is_significant = eigenvalues > 1e-5 * eigenvalues[-1]
    whitening = eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    gram_matrix = whitening.T @ moments[:, : len(landmark_rows)] @ whitening
    targets = whitening.T @ moments[:, len(landmark_rows) :]
    coefficients = whitening @ np.linalg.solve(
        gram_matrix + ridge * np.eye(len(gram_matrix)), targets
    )
    return LanguageModel(
        languages, max_gram, landmarks.grams, landmarks.weights(coefficients)
    )


def identify_language(
    documents_df: DataFrame, model: LanguageModel, output_col: str = "language"
) -> DataFrame:
    """Add or replace ``output_col``, a struct of ``lang_pred`` and ``score`` computed only from ``text``.

    The score, from 0 to 1, is the predicted language's share of the positive regression outputs times
    the fraction of the text's n-grams found in the landmarks, so mixed and unsupported languages score
    low. Ties are broken by language name. Text that is null or has no letters gets ``und`` and 0, as
    does all text if the model has no languages. Rows are classified independently.

    Long texts are scored in chunks that cover the full text. Chunk outputs and scores are averaged,
    weighted by length, so that longer texts are not penalized.
    """
    broadcast_model = documents_df.sparkSession.sparkContext.broadcast(vars(model))

    @arrow_udf("lang_pred string, score double")
    def predict(column: pa.Array) -> pa.Array:
        texts = texts_of(column)
        languages = []
        scores = []
        while batch := list(islice(texts, _TEXTS_PER_BATCH)):
            batch_languages, batch_scores = LanguageModel(
                **broadcast_model.value
            ).predict(batch)
            languages += batch_languages
            scores += batch_scores.tolist()
        fields = [pa.array(languages, pa.string()), pa.array(scores, pa.float64())]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])

    # Mark the UDF nondeterministic so the optimizer does not evaluate it twice when the result is filtered.
    return documents_df.withColumn(output_col, predict.asNondeterministic()("text"))


def keep_known_languages(
    documents_df: DataFrame, model: LanguageModel, min_score: float = 0.2
) -> DataFrame:
    """Filter to documents written in one of the model's languages, preserving all columns.

    Rows whose text is null or has no letters are dropped. The default ``min_score`` accepts a mix of
    a few known languages. If the model has no languages, all other rows are kept.
    """
    if not model.languages:
        return documents_df.filter(col("text").rlike(_HAS_LETTER))
    scored_df = identify_language(
        documents_df.select(struct("*").alias("row"), "text"), model
    )
    is_known_language = (col("language.lang_pred") != UNDETERMINED) & (
        col("language.score") >= min_score
    )
    return scored_df.filter(is_known_language).select("row.*")


def _sample_per_language(labelled_df: DataFrame, sample_size: int) -> DataFrame:
    """Sample the distinct texts with the smallest hashes per language, pre-filtering by hash before shuffling text."""
    valid_df = labelled_df.filter(
        col("lang").isNotNull() & col("text").rlike(_HAS_LETTER)
    ).select("lang", "text", (xxhash64("text") / 2.0**64 + 0.5).alias("draw"))
    thresholds_df = valid_df.groupBy("lang").agg(
        ((1.5 * sample_size + 30) / approx_count_distinct("draw")).alias("limit")
    )
    return (
        look_up(valid_df, thresholds_df, ["lang"])
        .filter("draw <= limit")
        .distinct()
        .select(
            "lang",
            "text",
            row_number()
            .over(Window.partitionBy("lang").orderBy("draw"))
            .alias("place"),
        )
        .filter(col("place") <= sample_size)
    )


def _normalized_code_points(text: str) -> np.ndarray:
    """Return the code points of the lowercased words, with one space around each. Empty if there are no letters."""
    code_points = np.frombuffer(
        f" {unicodedata.normalize('NFC', text).lower()} ".encode("utf-32-le"), "<u4"
    )
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    return np.where(is_letter, code_points, ord(" "))[
        np.concatenate([[is_letter.any()], is_letter[1:] | is_letter[:-1]])
    ]


def _hash_ngrams(code_points: np.ndarray, max_gram: int) -> np.ndarray:
    presence = np.zeros(2**NGRAM_HASH_BITS, bool)
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for offset in range(max_gram):
        hashes = (hashes[:-1] + code_points[offset:]) * _HASH_MULTIPLIER
        presence[(hashes >> (32 - NGRAM_HASH_BITS)).astype(np.intp)] = True
    return presence


def _chunk_spectra(text: str, max_gram: int) -> Iterator[tuple[float, np.ndarray]]:
    """Yield (length fraction, spectrum) for evenly sized chunks of a text. Chunks overlap so no n-gram is lost."""
    code_points = _normalized_code_points(text)
    for start, end in pairwise(
        np.linspace(
            0,
            len(code_points),
            math.ceil(len(code_points) / CHUNK_CHARS) + 1,
            dtype=int,
        )
    ):
        yield (end - start) / len(code_points), _hash_ngrams(
            code_points[start : end + max_gram - 1], max_gram
        )


def _presence_matrix(
    spectra: Sequence[np.ndarray], ngrams: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the binary matrix of texts by ``ngrams`` and each text's total number of distinct n-gram hashes."""
    presence = np.array([row.take(ngrams) for row in spectra], np.float32)
    return presence, np.array([np.count_nonzero(row) for row in spectra])


class _Landmarks:
    """Landmark spectra, stored bit-packed and unpacked one block at a time."""

    def __init__(self, packed: np.ndarray):
        self.packed = packed
        self.grams = np.flatnonzero(np.unpackbits(np.bitwise_or.reduce(packed)))

    def unit_rows(self, spectra: Sequence[np.ndarray]) -> np.ndarray:
        presence, ngram_counts = _presence_matrix(spectra, self.grams)
        presence /= np.sqrt(np.maximum(ngram_counts, 1), dtype=np.float32)[:, None]
        return presence

    def kernel(self, unit_rows: np.ndarray) -> np.ndarray:
        return np.hstack([unit_rows @ block.T for _, block in self._blocks()]).astype(
            float
        )

    def own_kernel(self) -> np.ndarray:
        return np.vstack([self.kernel(block) for _, block in self._blocks()])

    def weights(self, coefficients: np.ndarray) -> np.ndarray:
        return sum(
            block.T @ coefficients[row_slice].astype(np.float32)
            for row_slice, block in self._blocks()
        )

    def _blocks(self) -> Iterator[tuple[slice, np.ndarray]]:
        for start in range(0, len(self.packed), 2 * _TEXTS_PER_BATCH):
            row_slice = slice(start, start + 2 * _TEXTS_PER_BATCH)
            yield row_slice, self.unit_rows(
                np.unpackbits(self.packed[row_slice], axis=1).view(bool)
            )


def _compute_normal_equations(
    examples_df: DataFrame,
    landmarks: _Landmarks,
    languages: Sequence[str],
    max_gram: int,
) -> np.ndarray:
    """Compute ``K.T @ [K, Y]``, where K is the example-landmark kernel matrix and Y holds one-hot language labels."""
    broadcast_landmarks = examples_df.sparkSession.sparkContext.broadcast(
        landmarks.packed
    )
    shape = (len(landmarks.packed), len(landmarks.packed) + len(languages))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        local_landmarks = _Landmarks(broadcast_landmarks.value)
        for batch in batches:
            for start in range(0, len(batch), 4 * _TEXTS_PER_BATCH):
                rows = batch.slice(start, 4 * _TEXTS_PER_BATCH)
                kernel = local_landmarks.kernel(
                    local_landmarks.unit_rows(
                        [spectrum(text, max_gram) for text in texts_of(rows["text"])]
                    )
                )
                one_hot_labels = [
                    [label == language for language in languages]
                    for label in rows["lang"].to_pylist()
                ]
                total += kernel.T @ np.hstack([kernel, one_hot_labels])
        yield pa.record_batch({"total": [total.tobytes()]})

    partition_totals = examples_df.mapInArrow(
        aggregate_partition, "total binary"
    ).collect()
    return sum(np.frombuffer(row.total).reshape(shape) for row in partition_totals)
