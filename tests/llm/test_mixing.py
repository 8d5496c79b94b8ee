import random
from collections import Counter

import pytest

from draftmill.llm.mixing import plan_mix
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import values

SCHEMA = "doc_id long, text string, source string"
WEIGHTS = {"hot": 1, "middle": 2, "rare": 5, None: 1}
LONGEST = 20


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = (
        ["hot"] * 500
        + ["middle"] * 400
        + ["rare"] * 30
        + [None] * 200
        + ["unwanted"] * 20
    )
    return [
        (doc_id, "w " * rng.randint(1, LONGEST), source)
        for doc_id, source in enumerate(sources)
    ]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return plan_mix(
        documents(spark, rows, SCHEMA), WEIGHTS, budget_share=1.0, max_epochs=2
    )


def count_words_by_source(rows) -> Counter:
    word_counts = Counter()
    for _, text, source, *_ in rows:
        word_counts[source] += len(text.split())
    return word_counts


def test_small_source_shortfall_is_redistributed_by_weight(mix, rows):
    word_counts = count_words_by_source(rows)
    words_per_weight = (word_counts.total() - 2 * word_counts["rare"]) / 4
    expected = {
        "hot": words_per_weight,
        "middle": 2 * words_per_weight,
        "rare": 2 * word_counts["rare"],
        None: words_per_weight,
        "unwanted": 0,
    }
    assert dict(values(mix.targets, "source", "target")) == pytest.approx(expected)


def test_mix_fits_budget_and_sources_are_within_one_document_of_target(mix, rows):
    sampled_words = count_words_by_source(mix.rows().collect())
    budget = count_words_by_source(rows).total()
    assert budget - LONGEST < sampled_words.total() <= budget
    assert all(
        abs(sampled_words[source] - target) < LONGEST
        for source, target in values(mix.targets, "source", "target")
    )


def test_documents_are_ordered_by_virtual_finish_time(mix):
    mixed_rows = mix.rows().orderBy("position").collect()
    targets = dict(values(mix.targets, "source", "target"))
    assert [row.position for row in mixed_rows] == list(range(len(mixed_rows)))
    cumulative_words, finish_times = Counter(), []
    for row in mixed_rows:
        cumulative_words[row.source] += len(row.text.split())
        finish_times.append(cumulative_words[row.source] / targets[row.source])
    assert finish_times == sorted(finish_times)


def test_each_epoch_reshuffles_entire_source(mix):
    rare_rows = mix.rows().filter("source = 'rare'").orderBy("position").collect()
    assert [row.epoch for row in rare_rows] == [0] * 30 + [1] * 30
    first_epoch = [row.doc_id for row in rare_rows[:30]]
    second_epoch = [row.doc_id for row in rare_rows[30:]]
    assert (
        sorted(first_epoch) == sorted(second_epoch) == list(range(900, 930))
        and sorted(first_epoch) != first_epoch != second_epoch
    )


def test_usage_matches_sampled_word_counts(mix, rows):
    sample_counts = Counter(row.doc_id for row in mix.rows(with_order=False).collect())
    assert values(mix.usage(), "id", "taken") == [
        (doc_id, sample_counts[doc_id] * len(text.split())) for doc_id, text, _ in rows
    ]


def test_mix_depends_on_seed_but_not_partitioning(spark, mix, rows, many_partitions):
    docs = documents(spark, rows[::-1], SCHEMA).repartition(7)
    assert values(plan_mix(docs, WEIGHTS, 1.0, 2).rows()) == values(mix.rows())
    assert values(plan_mix(docs, WEIGHTS, 1.0, 2, seed=1).rows()) != values(mix.rows())


def test_handles_edge_case_rows_and_budget_exceeding_available_data(spark):
    rows = [
        (1, "a b", "s"),
        (1, "a b", "s"),
        (1, "c", "s"),
        (None, "d", "s"),
        (2, "w " * 300_000, "t"),
    ]
    rows += [(3, None, "s"), (4, "", "s"), (5, " \n", "blank")]
    docs = with_conflicting_columns(documents(spark, rows, SCHEMA))
    mix = plan_mix(
        docs, {"s": 1, "t": 1, "blank": 1, "absent": 1}, budget_share=9, max_epochs=2
    )
    assert Counter((row.doc_id, row.text) for row in mix.rows().collect()) == {
        row[:2]: 2 for row in rows[:5]
    }
    assert_conflicting_columns_preserved(mix.rows(), "epoch", "position")
    assert_conflicting_columns_preserved(mix.rows(with_order=False))
    assert mix.rows(with_order=False).columns == docs.columns


def test_empty_input_returns_empty_mix(spark):
    mix = plan_mix(documents(spark, [], SCHEMA), {"s": 1})
    assert mix.rows().isEmpty() and mix.usage().isEmpty()
