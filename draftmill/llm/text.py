"""Arrow and NumPy text utilities that run inside Spark tasks: chunking, byte access and tokenization."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

# Intermediate arrays are many times larger than the input text, so Arrow batches are processed in chunks.
CHUNK_BYTES = 1 << 20
_BYTES_PER_ROW = 256


def build_byte_class_table(*patterns: str) -> bytes:
    """Build a lookup table mapping each byte to the 1-based index of the first matching pattern, or 0 if none match."""
    return bytes(
        next(
            (
                class_id
                for class_id, pattern in enumerate(patterns, 1)
                if re.fullmatch(pattern, chr(byte))
            ),
            0,
        )
        for byte in range(256)
    )


NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"
ALPHANUMERIC_PATTERN = r"[0-9A-Za-z\x80-\xFF]"
NON_WHITESPACE_CLASSES = build_byte_class_table(NON_WHITESPACE_PATTERN)
ALPHANUMERIC_CLASSES = build_byte_class_table(ALPHANUMERIC_PATTERN)


def sanitize_text(text: Column | str) -> Column:
    """Prepare text for Arrow by converting nulls to empty strings and replacing invalid UTF-8."""
    return make_valid_utf8(coalesce(text, lit("")))


def chunk_texts(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield chunks of about `CHUNK_BYTES` each. Texts are never split, so a long text can exceed that size."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _BYTES_PER_ROW
    split_indices = np.flatnonzero(np.diff(np.cumsum(sizes) // CHUNK_BYTES)) + 1
    for start, stop in pairwise([0, *split_indices, len(texts)]):
        yield texts.slice(start, stop - start)


def apply_text_kernel(
    text: Column | str, kernel: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply `kernel`, which returns one result per text, to chunks of texts. Only the text column is sent to Python.

    Spark broadcasts the kernel's closure, including any model it captures, so its size must be bounded.
    """

    @arrow_udf(result_type)
    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([kernel(chunk) for chunk in chunk_texts(texts)])

    return apply(sanitize_text(text))


def get_utf8_buffers(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes and each text's start offset. The last offset marks the end of the data."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts encoded as vocabulary indices. The tokens of text `i` are `ids[bounds[i]:bounds[i + 1]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, class_table: bytes) -> TokenizedTexts:
        """Tokenize texts into runs of bytes of the same nonzero class, and lowercase ASCII letters."""
        data, text_offsets = get_utf8_buffers(texts)
        byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
        in_token = byte_classes > 0
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary[:-1] & in_token)
        ends = np.flatnonzero(is_boundary[1:] & in_token)
        token_bytes = data.translate(
            None, bytes(byte for byte in range(256) if not class_table[byte])
        ).lower()
        token_offsets = np.concatenate([[0], np.cumsum(ends - starts + 1)])
        tokens = pa.LargeStringArray.from_buffers(
            len(starts), pa.py_buffer(token_offsets), pa.py_buffer(token_bytes)
        )
        encoded = tokens.dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token that is stable across processes."""
        return pd.util.hash_array(
            self.vocabulary.to_numpy(zero_copy_only=False), categorize=False
        )[self.ids]


def lookup_indices(vocabulary: pa.Array, values: pa.Array) -> np.ndarray:
    """Return the index of each value in `vocabulary`, or -1 if it is missing."""
    return pc.index_in(values, vocabulary.cast(values.type)).fill_null(-1).to_numpy()
