"""Language identification with a string kernel.

The blended-spectrum presence kernel counts the character n-grams, up to a maximum length, that two texts share,
normalized so that a text's self-similarity is 1 (Ionescu, Popescu and Cahill, "Can characters reveal your
native language?", EMNLP 2014). Each language gets a one-vs-rest kernel ridge regression. The Nystroem approximation
restricts the solution to combinations of a few landmark texts, so fitting solves one small linear system.

N-grams are hashed to a fixed number of columns. The kernel between a block of texts and the landmarks is then a
matrix product, and so is scoring, which uses the precomputed product of the landmarks and coefficients.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, create_map, lit, xxhash64

from cellarbook.llm.batches import (
    BlockFunction,
    with_text_derived_columns,
    map_characters,
    compute_offsets,
)
from cellarbook.llm.selection import unpack_row, pack_row
from cellarbook.session import materialize_with_metrics
from cellarbook.sources.location import Location

UNDETERMINED = "und"
MAX_TRAINING_ROWS = 6_000
NUM_LANDMARKS = 256
RIDGE_PENALTY = 0.01
# Low enough to keep texts of one or two words, and high enough to drop unknown scripts.
MIN_SCORE = 0.1

_MATRIX_ROWS = 32
_FITTING_TASKS = 8
_SPACE = ord(" ")
# An odd number close to 2**32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = 0x9E3779B1


@dataclass(frozen=True)
class CharNgramHasher:
    """Hashes character n-grams of length 1 to ``longest`` into ``2**bits`` feature columns.

    Text is lowercased, and each run of characters other than letters and combining marks collapses to one space.
    """

    longest: int = 4
    bits: int = 16

    def presence(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        """Yield boolean n-gram presence matrices with one row per text. Texts without letters get all-false rows."""
        for start in range(0, len(texts), _MATRIX_ROWS):
            yield self._presence(
                [
                    f" {text.decode(errors='replace')} "
                    for text in texts[start : start + _MATRIX_ROWS]
                ]
            )

    def _presence(self, texts: list[str]) -> np.ndarray:
        normalized = map_characters("".join(texts), _normalize_character, np.uint32)
        offsets = compute_offsets(texts)
        matrix = np.zeros((len(texts), 2**self.bits), bool)
        for row, text, start, end in zip(matrix, texts, offsets, offsets[1:]):
            if any(map(str.isalpha, text)):
                characters = normalized[start:end]
                is_letter = characters != _SPACE
                characters = characters[
                    np.concatenate([[True], is_letter[1:] | is_letter[:-1]])
                ]
                hashes = np.zeros(len(characters) + 1, np.uint32)
                for shift in range(self.longest):
                    hashes = (hashes[:-1] + characters[shift:]) * np.uint32(
                        _HASH_MULTIPLIER
                    )
                    row[(hashes >> (32 - self.bits)).astype(np.intp)] = True
        return matrix


@dataclass(frozen=True)
class LanguageModel:
    """A linear language classifier over hashed character n-grams.

    ``weights[column, language]`` is the landmarks' unit presence vectors times their regression coefficients.
    """

    languages: tuple[str, ...]
    spectrum: CharNgramHasher
    weights: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a model written by :meth:`save`."""
        data = json.loads(Location(spark, path).read_text())
        return cls(
            tuple(data["languages"]),
            CharNgramHasher(**data["spectrum"]),
            np.array(data["weights"], np.float32),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file at ``path``."""
        Location(spark, path).write_text(
            json.dumps(asdict(self) | {"weights": self.weights.tolist()})
        )

    def predictor(self) -> BlockFunction:
        """Return a function that maps each text to its top-scoring language and that score, clipped to [0, 1]."""
        languages = self.languages
        spectrum = self.spectrum
        weights = self.weights

        def predict(texts: list[bytes]) -> tuple[list[str], np.ndarray]:
            if not languages:
                return [UNDETERMINED] * len(texts), np.zeros(len(texts))
            blocks = [
                _compute_cosine_similarities(presence, weights)
                for presence in spectrum.presence(texts)
            ]
            scores, ngram_counts = map(np.concatenate, zip(*blocks))
            predictions = [
                languages[index] if count else UNDETERMINED
                for index, count in zip(scores.argmax(axis=1), ngram_counts)
            ]
            return predictions, scores.max(axis=1).clip(0, 1).astype(np.float64)

        return predict


def fit_language_model(
    labelled_df: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    landmarks: int = NUM_LANDMARKS,
    ridge: float = RIDGE_PENALTY,
    spectrum: CharNgramHasher = CharNgramHasher(),
) -> LanguageModel:
    """Fit a model on the full ``text`` and the ``lang`` label of at most ``max_training_rows`` rows.

    The row limit and the landmarks are split equally among languages. Rows are sampled by a hash of their text, so
    the model is independent of row order and ids, and duplicate texts count once. Rows without a label or without
    letters are ignored. If no rows remain, the model has no languages.
    """

    def pack_presence(texts: list[bytes]) -> list[list[bytes | None]]:
        rows = (
            row
            for matrix in spectrum.presence(texts)
            for row in np.packbits(matrix, axis=1)
        )
        return [[row.tobytes() if row.any() else None for row in rows]]

    features_df = with_text_derived_columns(
        _sample_by_language(labelled_df, max_training_rows),
        {"presence": pa.binary()},
        lambda: pack_presence,
    )
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy(col("presence").isNull(), "draw")
    )
    sample, metrics = materialize_with_metrics(
        features_df.select("lang", "presence", "share", row_number.alias("turn")).where(
            col("presence").isNotNull() & (col("turn") <= col("share"))
        ),
        languages=collect_set("lang"),
    )
    languages = tuple(sorted(metrics["languages"] or ()))
    weights = np.zeros((2**spectrum.bits, len(languages)), np.float32)
    if languages:
        landmark_rows = (
            sample.orderBy("turn", "lang")
            .limit(max(landmarks, len(languages)))
            .collect()
        )
        basis = _Landmarks([row["presence"] for row in landmark_rows])
        weights[basis.columns] = basis.unit_vectors() @ _solve_ridge_coefficients(
            sample, basis, languages, ridge
        )
    return LanguageModel(languages, spectrum, weights)


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` in [0, 1], based only on each row's full text.

    Null texts and texts without letters get ``und`` and 0, as do all texts if the model has no languages. Text unlike
    any training language scores low. Ties are broken alphabetically. Duplicate rows are preserved. Other columns pass
    through, including nulls; existing ``lang_pred`` and ``score`` columns are replaced.
    """
    predict = model.predictor()
    return with_text_derived_columns(
        documents, {"lang_pred": pa.string(), "score": pa.float64()}, lambda: predict
    )


def drop_unidentified(
    documents: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows identified as a known language with a score of at least ``min_score``, preserving all columns.

    A model with no languages cannot score text, so in that case only rows without letters are dropped.
    """
    if not model.languages:
        return documents.where(col("text").rlike(r"\p{L}"))
    predictions_df = identify_language(pack_row(documents, "text"), model)
    return unpack_row(
        predictions_df.where(
            (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
        )
    )


class _Landmarks:
    """Presence vectors of the landmark texts, restricted to the columns set in at least one of them."""

    def __init__(self, packed: list[bytes]):
        presence = _unpack_bits(packed)
        self.columns = np.flatnonzero(presence.any(axis=0))
        self._packed = np.packbits(presence[:, self.columns], axis=1)

    def unit_vectors(self) -> np.ndarray:
        """Return a matrix with one L2-normalized column per landmark."""
        vectors = np.unpackbits(self._packed, axis=1, count=len(self.columns)).astype(
            np.float32
        )
        vectors /= np.sqrt(vectors.sum(axis=1, keepdims=True))
        return vectors.T


def _sample_by_language(labelled_df: DataFrame, max_rows: int) -> DataFrame:
    """Return a stratified sample of distinct texts, slightly oversampling each language's ``share`` of ``max_rows``."""
    valid_df = labelled_df.select(col("lang").cast("string"), "text").where(
        col("lang").isNotNull()
    )
    lang_counts = valid_df.groupBy("lang").count().limit(max_rows + 1).collect()
    if len(lang_counts) > max_rows:
        raise ValueError(
            f"There are more languages than the {max_rows} training rows allowed"
        )
    quota = max_rows // max(len(lang_counts), 1)
    fractions = create_map(
        *(
            lit(value)
            for lang, count in lang_counts or [("", 1)]
            for value in (lang, 1.25 * quota / count)
        )
    )
    return (
        valid_df.withColumn("draw", xxhash64("text") / 2.0**64 + 0.5)
        .where(col("draw") <= fractions[col("lang")])
        .dropDuplicates(["lang", "draw"])
        .withColumn("share", lit(quota))
    )


def _solve_ridge_coefficients(
    sample: DataFrame, basis: _Landmarks, languages: tuple[str, ...], ridge: float
) -> np.ndarray:
    """Solve (K'K + ridge * L) a = K'Y, where K is the sample-landmark kernel and L the landmark-landmark kernel."""

    def accumulate_normal_equations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vectors = basis.unit_vectors()
        sums = np.zeros((vectors.shape[1], vectors.shape[1] + len(languages)))
        for batch in batches:
            for start in range(0, batch.num_rows, _MATRIX_ROWS):
                rows = batch.slice(start, _MATRIX_ROWS).to_pydict()
                kernel = _compute_cosine_similarities(
                    _unpack_bits(rows["presence"]), vectors, basis.columns
                )[0].astype(np.float64)
                targets = np.array(
                    [
                        [lang == language for language in languages]
                        for lang in rows["lang"]
                    ]
                )
                sums += kernel.T @ np.hstack([kernel, targets])
        yield pa.record_batch({"sums": [sums.tobytes()]})

    vectors = basis.unit_vectors()
    num_landmarks = vectors.shape[1]
    partial_sums = (
        sample.repartition(_FITTING_TASKS)
        .mapInArrow(accumulate_normal_equations, "sums binary")
        .collect()
    )
    sums = sum(np.frombuffer(row["sums"]) for row in partial_sums).reshape(
        num_landmarks, -1
    )
    system = sums[:, :num_landmarks] + ridge * (vectors.T @ vectors)
    return np.linalg.lstsq(system, sums[:, num_landmarks:], rcond=1e-9)[0].astype(
        np.float32
    )


def _compute_cosine_similarities(
    presence: np.ndarray, vectors: np.ndarray, columns: np.ndarray | slice = slice(None)
) -> tuple[np.ndarray, np.ndarray]:
    """Return the dot products of the L2-normalized rows with ``vectors``, and each row's n-gram count."""
    ngram_counts = np.array([np.count_nonzero(row) for row in presence], np.float32)
    return (
        presence[:, columns].astype(np.float32)
        @ vectors
        / np.sqrt(ngram_counts.clip(1))[:, None],
        ngram_counts,
    )


def _unpack_bits(packed: list[bytes]) -> np.ndarray:
    return np.unpackbits(
        np.frombuffer(b"".join(packed), np.uint8).reshape(len(packed), -1), axis=1
    ).view(bool)


def _normalize_character(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SPACE
    )
