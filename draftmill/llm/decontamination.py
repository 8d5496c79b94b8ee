"""Benchmark contamination detection using multi-pattern search (Wu and Manber, 1994).

The alphabet is the benchmark vocabulary, and the patterns are all word n-grams of its items. A shift table, indexed
by the last block of words in the search window, gives the distance the window can advance. On a zero shift, the same
suffix hash selects a bucket of patterns, a prefix hash filters it, and the remaining candidates are verified word
by word. Word ids come from an exact lookup, so hash collisions can cost time but never cause false positives.

The corpus is scanned without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_except,
    array_sort,
    arrays_zip,
    col,
    concat,
    concat_ws,
    flatten,
    lit,
    octet_length,
    sequence,
    struct,
    transform,
)

from draftmill.llm.arrays import expand_ranges
from draftmill.llm.frames import get_unused_column_name
from draftmill.llm.text import (
    ALPHANUMERIC_CLASSES,
    TokenizedTexts,
    apply_text_kernel,
    lookup_indices,
    sanitize_text,
)
from draftmill.operators.ordering import OrderedGroups, sum_before
from draftmill.sources.scratch import materialize, release

_BLOCK_WORDS = 3
_LANE_WORDS = 128
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MATCHES_SCHEMA = "struct<n_words: long, spans: array<struct<start: long, stop: long>>, item_ids: array<string>>"


@dataclass(frozen=True)
class ShiftTable:
    """Search table of distinct, equal-length patterns sorted by `keys`, with the items that contain each pattern."""

    patterns: np.ndarray
    shifts: np.ndarray
    keys: np.ndarray
    items: np.ndarray
    item_bounds: np.ndarray

    @classmethod
    def of(cls, windows: np.ndarray, items: np.ndarray) -> ShiftTable:
        """Build the table from rows of word ids, where `windows[i]` occurs in `items[i]`."""
        length = windows.shape[1]
        bits = max(16, len(windows).bit_length() + 3)
        block_size = _get_block_size(length)
        patterns, pattern_ids = np.unique(windows, axis=0, return_inverse=True)
        keys = _bucket_keys(patterns.T, bits)
        order = np.argsort(keys)
        shifts = np.full(1 << bits, length - block_size + 1, np.min_scalar_type(length))
        for stop in range(block_size, length + 1):
            shifts[_hash_ngrams(patterns.T[stop - block_size : stop], bits)] = (
                length - stop
            )
        postings = np.unique(
            np.column_stack([np.argsort(order)[pattern_ids.ravel()], items]), axis=0
        ).astype(np.int32)
        return cls(
            patterns[order],
            shifts,
            keys[order],
            postings[:, 1],
            _compute_offsets(postings[:, 0], len(patterns)),
        )

    @property
    def length(self) -> int:
        return self.patterns.shape[1]

    def search(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of each match.

        To vectorize the scan, the input is split into lanes whose search windows advance in lockstep.
        """
        window_ends = np.arange(self.length - 1, len(word_ids), _LANE_WORDS)
        limits = np.minimum(window_ends + _LANE_WORDS, len(word_ids))
        bits = len(self.shifts).bit_length() - 1
        window_offsets = np.arange(1 - self.length, 1)[:, None]
        candidate_ends = [window_ends[:0]]
        block_offsets = window_offsets[-_get_block_size(self.length) :]
        while len(window_ends):
            shifts = self.shifts[
                _hash_ngrams(word_ids[window_ends + block_offsets], bits)
            ]
            candidate_ends.append(window_ends[shifts == 0])
            window_ends = window_ends + np.maximum(shifts, 1)
            window_ends, limits = (
                window_ends[window_ends < limits],
                limits[window_ends < limits],
            )

        window_ends = np.concatenate(candidate_ends)
        candidates = word_ids[window_ends + window_offsets]
        keys = _bucket_keys(candidates, bits)
        candidate_idx, pattern_ids = expand_ranges(
            np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, "right")
        )
        is_match = (candidates.T[candidate_idx] == self.patterns[pattern_ids]).all(
            axis=1
        )
        return (
            window_ends[candidate_idx[is_match]] - self.length + 1,
            pattern_ids[is_match],
        )


@dataclass(frozen=True)
class BenchmarkIndex:
    """Search index over benchmark items, with one table per pattern length so short items don't limit every shift."""

    item_ids: pa.Array
    vocabulary: pa.Array
    tables: list[ShiftTable]

    @classmethod
    def of(cls, items: pa.Table, window: int) -> BenchmarkIndex:
        tokens = TokenizedTexts.of(items["text"].combine_chunks(), ALPHANUMERIC_CLASSES)
        lengths = np.minimum(tokens.counts, window)
        tables = []
        for length in np.unique(lengths[lengths > 0]):
            item_idx = np.flatnonzero(lengths == length)
            range_idx, starts = expand_ranges(
                tokens.bounds[item_idx], tokens.bounds[item_idx + 1] - length + 1
            )
            tables.append(
                ShiftTable.of(
                    tokens.ids[starts[:, None] + np.arange(length)], item_idx[range_idx]
                )
            )
        return cls(items["item_id"].combine_chunks(), tokens.vocabulary, tables)

    def findings(self, texts: pa.Array) -> pa.Array:
        """Return each text's word count, maximal spans of matched words and matched item ids."""
        tokens = TokenizedTexts.of(texts, ALPHANUMERIC_CLASSES)
        word_ids = lookup_indices(self.vocabulary, tokens.vocabulary)[tokens.ids]
        word_to_text = tokens.owners
        # Word `i` is at index `i + word_to_text[i]`; the padding after each text keeps spans from crossing texts.
        coverage_deltas = np.zeros(len(word_ids) + len(texts), np.int32)
        text_item_pairs = [np.empty((0, 2), np.int64)]
        for table in self.tables:
            starts, pattern_ids = table.search(word_ids)
            in_same_text = (
                word_to_text[starts] == word_to_text[starts + table.length - 1]
            )
            starts = starts[in_same_text]
            pattern_ids = pattern_ids[in_same_text]
            coverage_deltas[starts + word_to_text[starts]] += 1
            coverage_deltas[starts + word_to_text[starts] + table.length] -= 1
            text_idx, pattern_idx = np.unique(
                np.column_stack([word_to_text[starts], pattern_ids]), axis=0
            ).T
            match_idx, posting_idx = expand_ranges(
                table.item_bounds[pattern_idx], table.item_bounds[pattern_idx + 1]
            )
            text_item_pairs.append(
                np.column_stack([text_idx[match_idx], table.items[posting_idx]])
            )

        text_offsets = tokens.bounds + np.arange(len(texts) + 1)
        starts, stops = (
            np.flatnonzero(np.diff(np.cumsum(coverage_deltas) > 0, prepend=False))
            .reshape(-1, 2)
            .T
        )
        text_idx = np.searchsorted(text_offsets, starts, "right") - 1
        spans = pa.StructArray.from_arrays(
            [starts - text_offsets[text_idx], stops - text_offsets[text_idx]],
            ["start", "stop"],
        )
        spans = pa.ListArray.from_arrays(_compute_offsets(text_idx, len(texts)), spans)
        text_idx, item_idx = np.unique(np.concatenate(text_item_pairs), axis=0).T
        item_ids = pa.ListArray.from_arrays(
            _compute_offsets(text_idx, len(texts)), self.item_ids.take(item_idx)
        )
        return pa.StructArray.from_arrays(
            [tokens.counts, spans, item_ids], ["n_words", "spans", "item_ids"]
        )


def with_contamination(
    docs: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    max_index_bytes: int = 4 << 20,
    text_col: str = "text",
) -> DataFrame:
    """Annotate documents with matches of `window` consecutive words from the benchmark items `(item_id, text)`.

    Words are sequences of digits, ASCII letters in either case, and any non-ASCII characters. An item shorter than
    `window` is a single pattern. Adds `n_words`, `hit_spans` (0-based, half-open ranges of matched words), `n_hit`
    and the matched `item_ids` as sorted strings. These replace input columns with the same names.

    At most `max_index_bytes` of item text, plus one item, are indexed and broadcast at a time. A larger
    benchmark takes multiple passes over the corpus and gives the same result.

    Null and empty texts have no words and never match. An item with a null id still matches but is omitted from
    `item_ids`, and duplicate ids are listed once. All input rows are returned, including duplicates, and texts are
    not truncated. An empty benchmark matches nothing, and empty input returns no rows.
    """
    temp_col = get_unused_column_name(docs, "_findings")
    first_chunk, *remaining_chunks = _split_benchmark(benchmark_df, max_index_bytes)
    annotated_df = docs.withColumn(
        temp_col, _find_benchmark_matches(text_col, first_chunk, window)
    )
    checkpoints = []
    for chunk in remaining_chunks:
        checkpoints.append(materialize(annotated_df))
        release(*checkpoints[:-1])
        annotated_df = checkpoints[-1].withColumn(
            temp_col,
            _merge_matches(
                col(temp_col), _find_benchmark_matches(text_col, chunk, window)
            ),
        )
    matches = col(temp_col)
    output_columns = {
        "n_words": matches.n_words,
        "hit_spans": matches.spans,
        "n_hit": aggregate(
            matches.spans,
            lit(0).cast("long"),
            lambda acc, span: acc + span.stop - span.start,
        ),
        "item_ids": array_sort(array_distinct(array_compact(matches.item_ids))),
    }
    return annotated_df.withColumns(output_columns).drop(temp_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    max_hit_share: float = 0.0,
    text_col: str = "text",
) -> DataFrame:
    """Drop rows where `with_contamination` matches more than `max_hit_share` of the words. Other rows are unchanged."""
    annotated_df = with_contamination(
        docs.select(struct("*").alias("row"), col(text_col).alias("text")),
        benchmark_df,
        window,
    )
    return annotated_df.filter(col("n_hit") <= col("n_words") * max_hit_share).select(
        "row.*"
    )


def _split_benchmark(benchmark_df: DataFrame, max_bytes: int) -> Iterator[DataFrame]:
    """Split the benchmark items into size-bounded chunks. Always yields at least one chunk."""
    items_df = benchmark_df.select(
        col("item_id").cast("string"), sanitize_text("text").alias("text")
    )
    item_bytes = octet_length(concat_ws(" ", "item_id", "text")) + 1
    total_bytes = items_df.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= max_bytes:
        yield items_df
        return
    with_offsets_df = materialize(
        OrderedGroups.of(items_df, [], ["item_id", "text"])
        .add(offset=sum_before(item_bytes))
        .rows
    )
    for start in range(0, total_bytes, max_bytes):
        yield with_offsets_df.filter(
            col("offset").between(start, start + max_bytes - 1)
        )


def _find_benchmark_matches(text_col: str, items_df: DataFrame, window: int) -> Column:
    return apply_text_kernel(
        text_col,
        BenchmarkIndex.of(items_df.toArrow(), window).findings,
        _MATCHES_SCHEMA,
    )


def _merge_matches(left: Column, right: Column) -> Column:
    """Combine the matches from two passes, merging overlapping or adjacent spans."""

    def find_boundaries(step: int) -> Column:
        spans = concat(left.spans, right.spans)
        positions = flatten(
            transform(spans, lambda span: sequence(span.start, span.stop - 1))
        )
        return array_sort(
            array_except(positions, transform(positions, lambda pos: pos + step))
        )

    spans = arrays_zip(
        find_boundaries(1).alias("start"),
        transform(find_boundaries(-1), lambda pos: pos + 1).alias("stop"),
    )
    item_ids = concat(left.item_ids, right.item_ids)
    return struct(
        left.n_words.alias("n_words"), spans.alias("spans"), item_ids.alias("item_ids")
    )


def _get_block_size(pattern_length: int) -> int:
    return min(_BLOCK_WORDS, (pattern_length + 1) // 2)


def _hash_ngrams(ngrams: np.ndarray, bits: int) -> np.ndarray:
    """Hash each column of word ids to the given number of bits."""
    hashes = np.zeros(ngrams.shape[1], np.uint64)
    for word_ids in ngrams:
        hashes = (hashes + word_ids.astype(np.uint64)) * _GOLDEN_RATIO
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def _bucket_keys(windows: np.ndarray, bits: int) -> np.ndarray:
    """Concatenate each column's suffix and prefix hashes into a key, so a common suffix adds no comparisons."""
    block_size = _get_block_size(len(windows))
    return _hash_ngrams(windows[-block_size:], bits) << 32 | _hash_ngrams(
        windows[:-block_size], 32
    )


def _compute_offsets(sorted_ids: np.ndarray, count: int) -> np.ndarray:
    """Return the start offset of each id from 0 to `count` - 1, followed by the end offset."""
    return np.searchsorted(sorted_ids, np.arange(count + 1)).astype(np.int32)
