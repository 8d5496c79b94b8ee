"""Word and stem features, and selection of the terms that predict a label."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, sqrt

from draftmill.llm.text import (
    ALPHANUMERIC_CLASSES,
    TokenizedTexts,
    chunk_texts,
    lookup_indices,
    sanitize_text,
)

STEM_LENGTHS = (4, 5, 6, 7)

# Added to each text's word count so that a single word in a very short text is not overweighted.
_SMOOTHING_WORDS = 50


@dataclass(frozen=True)
class TermCounts:
    """Sparse term counts: a word with the term `terms[term[i]]` occurs `count[i]` times in text `text[i]`.

    A word's terms are its lowercase form and its stems, which are fixed-length prefixes followed by `*`.
    """

    terms: pa.Array
    text: np.ndarray
    term: np.ndarray
    count: np.ndarray
    words_per_text: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, selected_terms: Sequence[str] | None = None
    ) -> TermCounts:
        """Count `selected_terms`, which must be distinct, or all terms if it is None."""
        tokens = TokenizedTexts.of(pc.utf8_lower(texts), ALPHANUMERIC_CLASSES)
        vocabulary = tokens.vocabulary
        lengths = pc.utf8_length(tokens.vocabulary).to_numpy()
        word_ids_by_form = [
            np.arange(len(lengths)),
            *(np.flatnonzero(lengths >= length) for length in STEM_LENGTHS),
        ]
        stems = (
            pc.utf8_replace_slice(vocabulary.take(word_ids), length, 2**31, "*")
            for length, word_ids in zip(STEM_LENGTHS, word_ids_by_form[1:])
        )
        forms = pa.concat_arrays([vocabulary, *stems])
        terms = (
            forms.unique()
            if selected_terms is None
            else pa.array(selected_terms, forms.type)
        )
        term_ids_by_word = np.full((len(vocabulary), len(word_ids_by_form)), -1)
        form_types = np.repeat(
            np.arange(len(word_ids_by_form)),
            [len(word_ids) for word_ids in word_ids_by_form],
        )
        term_ids_by_word[np.concatenate(word_ids_by_form), form_types] = lookup_indices(
            terms, forms
        )

        positions = np.flatnonzero((term_ids_by_word.max(axis=1) >= 0)[tokens.ids])
        text_word_keys, counts = np.unique(
            tokens.owners[positions] << 32 | tokens.ids[positions], return_counts=True
        )
        term_ids = term_ids_by_word[text_word_keys & 0xFFFFFFFF]
        key_idx, form_idx = np.nonzero(term_ids >= 0)
        return cls(
            terms,
            text_word_keys[key_idx] >> 32,
            term_ids[key_idx, form_idx],
            counts[key_idx],
            tokens.counts,
        )

    @property
    def strength(self) -> np.ndarray:
        """Counts divided by the square root of the smoothed text length, since long texts contain terms by chance."""
        return self.count / np.sqrt(self.words_per_text[self.text] + _SMOOTHING_WORDS)


def select_predictive_terms(
    examples: DataFrame, limit: int, min_precision: float, min_score: float = 4.5
) -> list[str]:
    """Return the terms most predictive of a high `label` in materialized examples `(text, label)`, best first.

    A term's score is the z-statistic of a score test on its strength (length-normalised count). Each distinct word
    in a text is one observation, so a stem gains from each distinct word form but not from repetition. A term's
    precision is the strength-weighted mean label of the texts that contain it.
    """
    base_rate = examples.agg(avg("label")).first()[0]
    if base_rate is None or not 0 < base_rate < 1:
        return []
    stats_df = examples.select(sanitize_text("text").alias("text"), "label").mapInArrow(
        _aggregate_term_stats,
        "term string, mass double, labelled double, squares double",
    )
    stats_df = stats_df.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ("mass", "labelled", "squares"))
    )
    score = F.round(
        (col("labelled") - col("mass") * base_rate)
        / sqrt(col("squares") * base_rate * (1 - base_rate)),
        6,
    )
    predictive_df = stats_df.filter(
        (score >= min_score) & (col("labelled") >= col("mass") * min_precision)
    )
    return [
        row.term
        for row in predictive_df.orderBy(score.desc(), "term").limit(limit).collect()
    ]


def _aggregate_term_stats(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = batch["label"].to_numpy()
        for texts in chunk_texts(batch["text"]):
            counts = TermCounts.of(texts)
            strength = counts.strength
            stats = {
                "mass": strength,
                "labelled": strength * labels[counts.text],
                "squares": strength**2,
            }
            sums = {
                name: np.bincount(counts.term, values).astype(float)
                for name, values in stats.items()
            }
            yield pa.record_batch({"term": counts.terms.cast(pa.string()), **sums})
            labels = labels[len(texts) :]
