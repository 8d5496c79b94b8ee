"""Word vectors built with random indexing (Kanerva, Kristoferson and Holst, 2000; Sahlgren, 2005).

Every word has a fixed, sparse index vector with a few randomly placed +1 and -1 entries. Its context vector is the
sum of its neighbours' index vectors over the whole corpus. This takes a single pass, with partial aggregation
before the shuffle. Words are hashed to a fixed number of rows, so the table does not grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from draftmill.llm.arrays import matrix_to_list_array, list_array_to_matrix
from draftmill.llm.text import (
    ALPHANUMERIC_PATTERN,
    NON_WHITESPACE_PATTERN,
    TokenizedTexts,
    build_byte_class_table,
    chunk_texts,
    sanitize_text,
)

# Runs of punctuation and line breaks also count as tokens because they are strong signals of document type.
_TOKEN_CLASSES = build_byte_class_table(
    ALPHANUMERIC_PATTERN, NON_WHITESPACE_PATTERN, r"\n"
)
_SIGNS = np.array([1, -1, 1, -1])
_LAGS = (1, 2, 3)
_WORDS_PER_CHUNK = 4096


@dataclass(frozen=True)
class WordVectors:
    """An embedding table with one vector per word hash bucket."""

    table: np.ndarray

    @classmethod
    def learn(
        cls,
        docs: DataFrame,
        num_buckets: int = 1 << 15,
        dimensions: int = 64,
        seed: int = 0,
        text: str = "text",
    ) -> WordVectors:
        """Learn word vectors from all tokens in `docs`.

        A word's vector is its index vector plus its context vector minus the corpus-wide context, each normalized.
        """
        band_width = dimensions // len(_SIGNS)
        nonzero_dims = np.random.default_rng(seed).integers(
            0, band_width, (num_buckets, len(_SIGNS))
        ) + band_width * np.arange(len(_SIGNS))
        nonzero_dims = nonzero_dims.astype(np.int16)
        sums = docs.select(sanitize_text(text).alias("text")).mapInArrow(
            lambda batches: _sum_context_vectors(batches, nonzero_dims, dimensions),
            "row long, context array<long>",
        )
        context_sum = array(
            *(F.sum(col("context")[dim]) for dim in range(dimensions))
        ).cast("array<float>")
        sums = sums.groupBy("row").agg(context_sum.alias("context")).toArrow()

        table = np.zeros((num_buckets, dimensions), np.float32)
        np.put_along_axis(table, nonzero_dims, _SIGNS / np.linalg.norm(_SIGNS), axis=1)
        contexts = list_array_to_matrix(sums["context"], dimensions)[
            np.argsort(sums["row"].to_numpy())
        ]
        table[np.sort(sums["row"].to_numpy())] += _normalize_vectors(
            contexts
        ) - _normalize_vectors(contexts.sum(axis=0, keepdims=True))
        return cls(table)

    @property
    def pooled_width(self) -> int:
        return 2 * self.table.shape[1] + len(_LAGS) + 2

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Return one vector per text, pooled over all its tokens."""
        tokens = TokenizedTexts.of(texts, _TOKEN_CLASSES)
        row_indices = _hash_to_row_indices(tokens, len(self.table))
        pooled = [
            self._pool(row_indices[start:stop])
            for start, stop in pairwise(tokens.bounds.tolist())
        ]
        return np.array(pooled, np.float32).reshape(len(texts), self.pooled_width)

    def _pool(self, row_indices: np.ndarray) -> np.ndarray:
        """Concatenate the vectors' mean, standard deviation, mean lagged dot products, norm of the mean and log count.

        The mean captures a text's vocabulary, and the lagged dot products capture repetition.
        """
        total = np.zeros(self.table.shape[1])
        sum_squares = np.zeros(self.table.shape[1])
        lag_products = np.zeros(len(_LAGS))
        for start in range(0, len(row_indices), _WORDS_PER_CHUNK):
            chunk_with_lookahead = self.table.take(
                row_indices[start : start + _WORDS_PER_CHUNK + max(_LAGS)], axis=0
            )
            chunk = chunk_with_lookahead[:_WORDS_PER_CHUNK]
            ones = np.ones(len(chunk), np.float32)
            total += ones @ chunk
            sum_squares += ones @ np.square(chunk)
            shifted_chunks = [
                chunk_with_lookahead[lag : lag + _WORDS_PER_CHUNK] for lag in _LAGS
            ]
            lag_products += [
                np.vdot(chunk[: len(vectors)], vectors) for vectors in shifted_chunks
            ]
        count = max(len(row_indices), 1)
        mean = total / count
        std = np.sqrt(np.maximum(sum_squares / count - mean**2, 0))
        return np.concatenate(
            [mean, std, lag_products / count, [np.sqrt(mean @ mean), np.log(count)]]
        )


def _hash_to_row_indices(tokens: TokenizedTexts, num_buckets: int) -> np.ndarray:
    return (tokens.hashes() % np.uint64(num_buckets)).astype(np.int64)


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def _sum_context_vectors(
    batches: Iterator[pa.RecordBatch], nonzero_dims: np.ndarray, dimensions: int
) -> Iterator[pa.RecordBatch]:
    """Sum the context vectors for one partition. Integer arithmetic makes the result independent of order."""
    sums = np.zeros((len(nonzero_dims), dimensions), np.int64)
    for texts in (chunk for batch in batches for chunk in chunk_texts(batch["text"])):
        tokens = TokenizedTexts.of(texts, _TOKEN_CLASSES)
        row_indices = _hash_to_row_indices(tokens, len(nonzero_dims))
        in_same_text = np.diff(tokens.owners) == 0
        left_rows = row_indices[:-1][in_same_text]
        right_rows = row_indices[1:][in_same_text]
        for token_rows, neighbour_rows in (
            (left_rows, right_rows),
            (right_rows, left_rows),
        ):
            for dims, sign in zip(nonzero_dims.T, _SIGNS):
                np.add.at(
                    sums.ravel(), token_rows * dimensions + dims[neighbour_rows], sign
                )
    nonzero_rows = np.flatnonzero(sums.any(axis=1))
    yield pa.record_batch(
        {"row": nonzero_rows, "context": matrix_to_list_array(sums[nonzero_rows])}
    )
