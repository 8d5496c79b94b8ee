"""Text shingling and b-bit MinHash signatures (Broder, 1997; Li and König, 2010)."""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array_intersect, size

from draftmill.llm.arrays import matrix_to_list_array
from draftmill.llm.text import NON_WHITESPACE_CLASSES, TokenizedTexts, apply_text_kernel

_POSITION_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_CHUNK = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Word shingle size and Jaccard similarity threshold for near-duplicate detection.

    Texts are split into words on ASCII whitespace, and ASCII letters are lowercased. A text with fewer than
    `shingle_words` words forms a single shingle. Shingles are represented by 64-bit hashes.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and the threshold must be above 0 and at most 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), to avoid rounding errors for pairs exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def reached(
        self, overlap: Column | np.ndarray, size_sum: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Check whether two sets meet the threshold, given their overlap and summed sizes. Pass 64-bit integers."""
        numerator, denominator = self.ratio
        return overlap * denominator >= (size_sum - overlap) * numerator

    def holds(self, left: Column, right: Column) -> Column:
        """Check whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        overlap = size(array_intersect(left, right)).cast("long")
        return self.reached(overlap, size(left).cast("long") + size(right))

    def radius(self, num_symbols: int, miss_rate: float) -> int:
        """Return the smallest Hamming radius that misses a pair at the threshold with probability at most `miss_rate`."""
        tail_prob = 0.0
        for distance in range(num_symbols, 0, -1):
            tail_prob += (
                math.comb(num_symbols, distance)
                * (1 - self.threshold) ** distance
                * self.threshold ** (num_symbols - distance)
            )
            if tail_prob > miss_rate:
                return distance
        return 0

    def shingles(self, text_col: Column | str) -> Column:
        """Return a text's distinct shingle hashes as a sorted array."""
        return apply_text_kernel(
            text_col,
            lambda texts: pa.array(list(self._sets(texts)), pa.list_(pa.int64())),
            "array<long>",
        )

    def sketch(self, text_col: Column | str, num_symbols: int, seed: int) -> Column:
        """Return the `size`, 128-bit `digest` and MinHash `signature` of a text's shingle set.

        Each signature symbol is the low 16 bits of the set's minimum under a separate permutation, so the
        probability that two signatures match at a position is at least the Jaccard similarity of their sets.
        """
        permutations = (
            np.random.default_rng(seed).integers(0, 2**32, num_symbols, np.uint32) | 1
        )

        def compute_sketches(texts: pa.Array) -> pa.Array:
            shingle_sets = list(self._sets(texts))
            minhashes = np.array(
                [
                    _compute_minhashes(shingles, permutations)
                    for shingles in shingle_sets
                ]
            )
            fields = {
                "size": pa.array(
                    [len(shingles) for shingles in shingle_sets], pa.int64()
                ),
                "digest": pa.array(
                    [
                        hashlib.sha256(shingles).digest()[:16]
                        for shingles in shingle_sets
                    ],
                    pa.binary(),
                ),
                "signature": matrix_to_list_array(minhashes.astype(np.int16)),
            }
            return pa.StructArray.from_arrays(list(fields.values()), list(fields))

        return apply_text_kernel(
            text_col,
            compute_sketches,
            "struct<size: long, digest: binary, signature: array<short>>",
        )

    def _sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        words = TokenizedTexts.of(texts, NON_WHITESPACE_CLASSES)
        num_words = len(words.ids)
        hashes = np.concatenate(
            [words.hashes(), np.zeros(self.shingle_words, np.uint64)]
        )
        remaining_words = words.bounds[1:][words.owners] - np.arange(num_words)
        shingles = np.zeros(num_words, np.uint64)
        for offset in range(self.shingle_words):
            shingles = (
                shingles
                + hashes[offset : offset + num_words] * (remaining_words > offset)
            ) * _POSITION_FACTOR
            shingles ^= shingles >> np.uint64(32)
        for start, stop in pairwise(words.bounds.tolist()):
            doc_shingles = np.sort(
                shingles[start:stop][
                    : max(stop - start - self.shingle_words + 1, 1)
                ].view(np.int64)
            )
            yield np.concatenate(
                [
                    doc_shingles[:1],
                    doc_shingles[1:][doc_shingles[1:] != doc_shingles[:-1]],
                ]
            )


def _compute_minhashes(shingles: np.ndarray, permutations: np.ndarray) -> np.ndarray:
    """Return the minimum shingle hash under each permutation (multiplication by an odd number modulo 2 ** 32)."""
    minhashes = np.full(len(permutations), 2**32 - 1, np.uint32)
    values = shingles.astype(np.uint32)[:, None]
    for start in range(0, len(values), _SHINGLES_PER_CHUNK):
        np.minimum(
            minhashes,
            (values[start : start + _SHINGLES_PER_CHUNK] * permutations).min(axis=0),
            out=minhashes,
        )
    return minhashes
