import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from draftmill.llm.decontamination import (
    BenchmarkIndex,
    ShiftTable,
    drop_contaminated,
    with_contamination,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, values

ITEMS_SCHEMA = "item_id long, text string"
QUESTION = "which of these twelve made up words comes last in the question"


def brute_force(
    text: str | None, items: list[tuple], window: int
) -> tuple[int, set[int], list[str]]:
    def tokenize(value: str | None) -> list[bytes]:
        return re.findall(rb"[0-9a-z\x80-\xff]+", (value or "").encode().lower())

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        width = min(window, len(item_words))
        ngrams = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
        } - {()}
        for start in range(len(words) - width + 1):
            if tuple(words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(str(item_id))
    return len(words), hit_positions, sorted(matched_ids)


def runs(positions: set[int]) -> list[tuple[int, int]]:
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )


@settings(database=None, max_examples=300, deadline=None)
@given(
    texts=st.lists(st.text("aAbé -", max_size=600), min_size=1),
    item_texts=st.lists(st.text("abé .", max_size=25)),
    window=st.integers(1, 5),
)
def test_search_has_no_false_negatives_or_false_positives(texts, item_texts, window):
    items = [(str(item_id), text) for item_id, text in enumerate(item_texts)]
    table = pa.table(
        [pa.array([item[index] for item in items], pa.string()) for index in (0, 1)],
        ["item_id", "text"],
    )
    for text, result in zip(
        texts,
        BenchmarkIndex.of(table, window).findings(pa.array(texts)).to_pylist(),
        strict=True,
    ):
        n_words, hit_positions, item_ids = brute_force(text, items, window)
        assert (result["n_words"], sorted(result["item_ids"])) == (n_words, item_ids)
        assert [(span["start"], span["stop"]) for span in result["spans"]] == runs(
            hit_positions
        )


def test_blocks_absent_from_patterns_get_maximum_shift():
    table = ShiftTable.of(np.arange(10, dtype=np.int32)[None], np.zeros(1, int))
    assert sorted(table.shifts[table.shifts != 8]) == list(range(8))


def test_search_does_not_check_every_pattern_with_shared_suffix():
    ngrams = np.zeros((100_000, 10), np.int32)
    ngrams[:, 0] = np.arange(1, 100_001)
    words = np.zeros(200_000, np.int32)
    words[500] = 77
    table = ShiftTable.of(ngrams, np.arange(100_000))
    starts, pattern_indices = table.search(words)
    assert starts.tolist() == [500] and table.patterns[pattern_indices, 0].tolist() == [
        77
    ]


@pytest.mark.parametrize("max_index_bytes", [1 << 20, 1000])
def test_single_and_multi_pass_match_brute_force(spark, max_index_bytes):
    rng = random.Random(3)
    items = [
        (item_id, " ".join(generate_words(rng, rng.choice([3, 7, 10, 25, 40]))))
        for item_id in range(25)
    ]
    items.append((100, items[4][1] + " and more"))
    rows = []
    for index in range(120):
        passages = [
            rng.choice(items)[1].upper().split()[rng.choice([0, 0, 2]) :][:14]
            for _ in range(index % 3)
        ]
        rows.append(
            (
                index,
                ", ".join(generate_words(rng, rng.randint(0, 300)) + sum(passages, [])),
            )
        )
    result = with_contamination(
        documents(spark, rows),
        documents(spark, items, ITEMS_SCHEMA),
        max_index_bytes=max_index_bytes,
    )
    expected = [(doc_id, *brute_force(text, items, 10)) for doc_id, text in rows]
    assert values(result, "doc_id", "n_words", "hit_spans", "n_hit", "item_ids") == [
        (doc_id, n_words, runs(hit_positions), len(hit_positions), item_ids)
        for doc_id, n_words, hit_positions, item_ids in expected
    ]


def test_handles_edge_case_rows(spark):
    items = [
        (10, QUESTION),
        (9, QUESTION),
        (9, "Short one"),
        (None, "nameless"),
        (1, None),
        (2, "?!"),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, "filler " * 500_000 + QUESTION),
        (None, "nameless"),
        *[(4, "a SHORT-one")] * 2,
    ]
    result = with_contamination(
        documents(spark, rows), documents(spark, items, ITEMS_SCHEMA)
    )
    assert values(result, "doc_id", "n_words", "n_hit", "item_ids") == [
        (None, 1, 1, []),
        (1, 0, 0, []),
        (2, 0, 0, []),
        (3, 500_012, 12, ["10", "9"]),
        *[(4, 3, 2, ["9"])] * 2,
    ]


def test_drop_contaminated_preserves_clean_rows_without_shuffle(spark):
    rows = [
        (1, QUESTION),
        (2, QUESTION[:40]),
        (3, None),
        (4, QUESTION + " filler" * 100),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string"), "n_hit"
    )
    benchmark = documents(spark, [(1, QUESTION)], ITEMS_SCHEMA)
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns and values(
        clean_docs, "doc_id", "n_hit"
    ) == [(2, "mine"), (3, "mine")]
    assert get_executed_plan(clean_docs).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(clean_docs)
    assert values(drop_contaminated(docs, benchmark, max_hit_share=0.5), "doc_id") == [
        (2,),
        (3,),
        (4,),
    ]
    assert_conflicting_columns_preserved(with_contamination(docs, benchmark))


def test_handles_empty_inputs(spark):
    assert values(
        with_contamination(
            documents(spark, [(1, "a")]), documents(spark, [], ITEMS_SCHEMA)
        ),
        "n_hit",
    ) == [(0,)]
    assert (
        with_contamination(
            documents(spark, []), documents(spark, [(1, "a")], ITEMS_SCHEMA)
        ).collect()
        == []
    )
