import random
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest

from draftmill.llm.language import (
    codewords,
    filter_by_language,
    train_language_model,
    with_language,
)
from tests.llm.corpus import (
    SYLLABLES,
    assert_conflicting_columns_preserved,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, values

SCHEMA = "doc_id long, text string, lang string"


def make_labelled_rows(seed: int, languages: list[str], num_words: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (doc_id, " ".join(generate_words(rng, num_words, language)), language)
        for doc_id, language in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = make_labelled_rows(1, ["west"] * 300 + list(SYLLABLES) * 8, 60)
    rows += [(0, None, "none"), (0, "12", "digits"), (0, "a", None)]
    return train_language_model(
        with_conflicting_columns(documents(spark, rows, SCHEMA), "language"),
        sample_size=50,
    )


@pytest.mark.parametrize("count", [2, 3, 4, 5, 9, 40])
def test_codewords_differ_in_at_least_half_their_bits(count):
    codebook = codewords(count)
    assert len(codebook) == count and all(
        (left != right).mean() >= 0.5 for left, right in combinations(codebook, 2)
    )


def test_predicts_language_of_unseen_texts(spark, model):
    predictions = with_language(
        documents(spark, make_labelled_rows(2, list(SYLLABLES) * 25, 8), SCHEMA), model
    ).collect()
    assert model.languages == sorted(SYLLABLES)
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1 and not row.ambiguous
        for row in predictions
    )


def test_decoding_corrects_single_classifier_error(model):
    for flip_mask in np.eye(model.codewords.shape[1]):
        assert model.shares(4 * model.codewords * (1 - 2 * flip_mask)).argmax(
            axis=1
        ).tolist() == [0, 1, 2, 3]


def test_loss_weights_downweight_unreliable_bits_per_language(model):
    differing_bits = np.flatnonzero(model.codewords[0] != model.codewords[1])
    margins = 4 * model.codewords[:1].copy()
    margins[0, differing_bits[1:]] *= -1
    weights = model.loss_weights.copy()
    weights[0, differing_bits[1:]] = 0.01
    assert (
        model.shares(margins).argmax() != 0
        and replace(model, loss_weights=weights).shares(margins).argmax() == 0
    )


def test_indistinguishable_languages_tie_and_are_flagged_ambiguous(spark):
    docs = documents(spark, [(1, "same words", "b"), (2, "same words", "a")], SCHEMA)
    ambiguous_model = train_language_model(docs)
    assert set(
        values(with_language(docs, ambiguous_model), "lang_pred", "score", "ambiguous")
    ) == {("a", 0.5, True)}
    assert filter_by_language(docs, ambiguous_model).isEmpty()


def test_some_mixed_language_texts_are_flagged_ambiguous(spark, model):
    rng = random.Random(3)
    north = generate_words(rng, 100, "north")
    south = generate_words(rng, 100, "south")
    mixed_docs = documents(
        spark,
        [
            (north_pct, " ".join(north[:north_pct] + south[north_pct:]))
            for north_pct in range(101)
        ],
    )
    ambiguous_pcts = [
        north_pct
        for north_pct, in values(
            with_language(mixed_docs, model).filter("ambiguous"), "doc_id"
        )
    ]
    assert ambiguous_pcts and 25 < min(ambiguous_pcts) and max(ambiguous_pcts) < 75


def test_handles_edge_case_rows(spark, model):
    long_text = "thing whou " * 20_000 + "laminoção " * 200_000
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + € 😀"),
        (4, long_text),
        (None, "ШАКО ВЕТДА"),
        (None, "ШАКО ВЕТДА"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "score")
    predictions = with_language(docs, model)
    assert_conflicting_columns_preserved(predictions)
    expected = [
        (None, "east"),
        (None, "east"),
        (1, "und"),
        (2, "und"),
        (3, "und"),
        (4, "south"),
    ]
    assert values(predictions, "doc_id", "lang_pred") == expected
    assert set(
        values(predictions.filter("lang_pred = 'und'"), "score", "ambiguous")
    ) == {(0.0, False)}
    assert values(filter_by_language(docs, model), "doc_id", "score") == [
        (None, "mine"),
        (None, "mine"),
        (4, "mine"),
    ]
    south_docs = filter_by_language(docs, model, ["south"])
    assert (
        values(south_docs, "doc_id") == [(4,)]
        and get_executed_plan(south_docs).count("ArrowEvalPython") == 1
    )


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0.0)), ([(1, "words", "only")], ("only", 1.0))]
)
def test_handles_fewer_than_two_languages(spark, rows, expected):
    model = train_language_model(documents(spark, rows, SCHEMA))
    assert values(
        with_language(documents(spark, [(1, "text")]), model), "lang_pred", "score"
    ) == [expected]
    assert with_language(documents(spark, []), model).collect() == []
