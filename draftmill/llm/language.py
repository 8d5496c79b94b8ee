"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword, and each bit of the code has a binary classifier on byte n-grams that separates the
languages with that bit set from the rest. Any two codewords differ in at least half their bits, so decoding tolerates
a few classifier errors. Decoding is loss-weighted (Escalera, Pujol and Radeva, 2010): a codeword's loss is the
mean logistic loss of the margins, with each bit weighted by its accuracy on that language.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnotnull, lit, posexplode

from draftmill.functions.literals import create_named_map
from draftmill.llm.arrays import matrix_to_list_array
from draftmill.llm.frames import hash_sample_predicate, with_struct_fields
from draftmill.llm.text import (
    CHUNK_BYTES,
    chunk_texts,
    apply_text_kernel,
    sanitize_text,
)
from draftmill.sources.scratch import intermediates, materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_LETTER_PATTERN = r"\p{L}"
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
_NGRAM_MASKS = np.array([[0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
_BUCKET_BITS = 14
_BUCKETS = 1 << _BUCKET_BITS
_GOLDEN_RATIO = np.uint32(0x9E3779B1)

# Pseudo-count of zero-weight n-grams added to every text, to avoid overconfident predictions on short texts.
_SMOOTHING_NGRAMS = 30
_TARGET_MARGIN = 4.0


@dataclass(frozen=True)
class LanguageModel:
    """`codewords` and `loss_weights` have shape (languages, bits); `classifiers` has one row per bit."""

    languages: list[str]
    codewords: np.ndarray
    classifiers: np.ndarray
    loss_weights: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return the margin per text and bit: the smoothed mean of the text's n-gram weights."""
        margins = [
            self.classifiers @ counts / (counts.sum() + _SMOOTHING_NGRAMS)
            for counts in _count_ngrams(texts)
        ]
        return np.reshape(margins, (len(texts), len(self.classifiers)))

    def shares(self, margins: np.ndarray) -> np.ndarray:
        """Return each text's language scores: the inverse codeword losses, normalised to sum to 1."""
        codes = zip(self.codewords, self.loss_weights)
        scores = 1 / (
            np.column_stack(
                [np.logaddexp(0, -margins * code) @ weights for code, weights in codes]
            )
            + 1e-9
        )
        return scores / scores.sum(axis=1, keepdims=True)

    def verdicts(self, texts: pa.Array, min_score_ratio: float) -> pa.Array:
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        scores = np.zeros((len(texts), len(self.languages) + 2))
        if self.languages:
            scores[:, 2:] = self.shares(self.margins(texts)) * has_letter[:, None]
        labels = pa.array([UNDETERMINED, UNDETERMINED, *self.languages]).take(
            scores.argmax(axis=1)
        )
        second_best, best = np.sort(scores, axis=1)[:, -2:].T
        return pa.StructArray.from_arrays(
            [labels, best, best < second_best * min_score_ratio],
            ["lang_pred", "score", "ambiguous"],
        )


def codewords(num_languages: int) -> np.ndarray:
    """Build codewords from the rows of a Hadamard matrix, dropping constant and duplicate columns.

    For up to five languages, this gives the exhaustive code, which contains every binary split.
    """
    order = max(16, 1 << (num_languages - 1).bit_length())
    rows = sorted(range(order), key=int.bit_count)[:num_languages]
    columns = {
        tuple(1 - 2 * ((row & column).bit_count() % 2) for row in rows)
        for column in range(order)
    }
    splits = sorted(column for column in columns if len(set(column)) > 1)
    return np.array(splits, float).reshape(len(splits), num_languages).T


def train_language_model(
    docs: DataFrame,
    sample_size: int = 4000,
    seed: int = 0,
    text_col: str = "text",
    language_col: str = "lang",
) -> LanguageModel:
    """Train a model on up to roughly `sample_size` distinct, untruncated texts per language.

    Rows with a null language or no letters are ignored. If no rows remain, the model has no languages.
    """
    examples = docs.select(
        sanitize_text(text_col).alias("text"),
        col(language_col).cast("string").alias("language"),
    )
    examples = examples.filter(isnotnull("language"))
    doc_counts = dict(
        examples.groupBy("language").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"`{language_col}` has more than {MAX_LANGUAGES} values")
    if doc_counts:
        fractions = create_named_map(
            {
                language: lit(sample_size / count)
                for language, count in doc_counts.items()
            }
        )
        examples = examples.filter(
            hash_sample_predicate(fractions[col("language")], seed)
        )
    with intermediates():
        examples = materialize(
            examples.distinct().filter(col("text").rlike(_LETTER_PATTERN))
        )
        model = _fit_bit_classifiers(examples)
        return (
            _calibrate_bit_classifiers(model, examples)
            if len(model.languages) > 1
            else model
        )


def with_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score_ratio: float = 1.1,
    text_col: str = "text",
) -> DataFrame:
    """Add `lang_pred` (the language of the nearest codeword), its `score` from 0 to 1, and an `ambiguous` flag.

    A text is ambiguous if its best score is less than `min_score_ratio` times the second best. Ties go to the
    language that sorts first.

    Texts that are null or have no letters get `und` with score 0 and are not ambiguous, as do all texts if the
    model has no languages. Predictions use the full text and no other columns. All input rows are preserved,
    including duplicates, and empty input returns no rows. Existing columns with the same names are overwritten.
    """
    return with_struct_fields(docs, _predict_language(model, min_score_ratio, text_col))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score_ratio: float = 1.1,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, that contain a letter and have an unambiguous prediction (in `languages`, if given)."""
    prediction = _predict_language(model, min_score_ratio, text_col)
    is_unambiguous = col(text_col).rlike(_LETTER_PATTERN) & ~prediction.ambiguous
    return docs.filter(
        is_unambiguous
        if languages is None
        else is_unambiguous & prediction.lang_pred.isin(list(languages))
    )


def _predict_language(
    model: LanguageModel, min_score_ratio: float, text_col: str
) -> Column:
    schema = "struct<lang_pred: string, score: double, ambiguous: boolean>"
    return apply_text_kernel(
        text_col, lambda texts: model.verdicts(texts, min_score_ratio), schema
    )


def _count_ngrams(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield hashed counts of the byte n-grams (n = 2 to 4) in each text's lowercased words."""
    for text in pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist():
        letters = b" ".join([b"", *text.translate(_LETTERS_ONLY_TABLE).split(), b"  "])
        windows = np.ndarray(len(letters) - 3, "<u4", letters, strides=(1,))
        counts = np.zeros(_BUCKETS, np.float32)
        for start in range(0, len(windows), CHUNK_BYTES):
            ngrams = windows[start : start + CHUNK_BYTES].copy() & _NGRAM_MASKS
            counts += np.bincount(
                (ngrams * _GOLDEN_RATIO >> 32 - _BUCKET_BITS).ravel(),
                minlength=_BUCKETS,
            ).astype("f")
        yield counts


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros(_BUCKETS))
    for batch in batches:
        counts = (
            counts
            for chunk in chunk_texts(batch["text"])
            for counts in _count_ngrams(chunk)
        )
        for language, ngram_counts in zip(batch["language"].to_pylist(), counts):
            totals[language] += ngram_counts
    for language, total in totals.items():
        buckets = np.flatnonzero(total)
        yield pa.record_batch(
            {
                "language": [language] * len(buckets),
                "bucket": buckets,
                "count": total[buckets],
            }
        )


def _fit_bit_classifiers(examples: DataFrame) -> LanguageModel:
    """Fit a naive Bayes classifier for each bit, weighting languages equally within each class."""
    counts = examples.mapInArrow(
        _count_ngrams_by_language, "language string, bucket long, count double"
    )
    counts = (
        counts.groupBy("language", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = sorted(counts["language"].unique().to_pylist())
    profiles = np.zeros((len(languages), _BUCKETS))
    rows = pc.index_in(counts["language"], pa.array(languages, pa.string())).to_numpy()
    profiles[rows, counts["bucket"].to_numpy()] = counts["count"].to_numpy()
    profiles = profiles / profiles.sum(axis=1, keepdims=True) + 0.02 / _BUCKETS

    codebook = codewords(len(languages))
    pos_probs, neg_probs = (
        (mask / mask.sum(axis=0)).T @ profiles for mask in (codebook > 0, codebook < 0)
    )
    return LanguageModel(
        languages,
        codebook,
        np.log(pos_probs / neg_probs).astype(np.float32),
        np.ones_like(codebook),
    )


def _calibrate_bit_classifiers(
    model: LanguageModel, examples: DataFrame
) -> LanguageModel:
    """Normalise all bit margins to a common scale, and weight each bit by its per-language accuracy."""
    margins = apply_text_kernel(
        "text", lambda texts: matrix_to_list_array(model.margins(texts)), "array<float>"
    )
    margins = examples.select("language", posexplode(margins).alias("bit", "margin"))
    margin_stats = margins.groupBy("language", "bit").agg(
        avg((col("margin") > 0).cast("int")),
        avg(F.abs("margin").cast("decimal(18, 9)")),
    )
    accuracy = np.zeros_like(model.codewords)
    scale = np.zeros_like(model.codewords)
    for language, bit, positive_rate, mean_abs_margin in margin_stats.collect():
        idx = model.languages.index(language), bit
        accuracy[idx], scale[idx] = (
            positive_rate if model.codewords[idx] > 0 else 1 - positive_rate
        ), mean_abs_margin
    accuracy += 1e-3
    classifiers = (
        model.classifiers * _TARGET_MARGIN / (scale.mean(axis=0)[:, None] + 1e-9)
    )
    weights = accuracy / accuracy.sum(axis=1, keepdims=True)
    return replace(
        model, classifiers=classifiers.astype(np.float32), loss_weights=weights
    )
