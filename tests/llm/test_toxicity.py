"""Test toxicity classification. All abusive texts and slang terms are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from draftmill.llm.label_model import LabelModel
from draftmill.llm.terms import TermCounts
from draftmill.llm.toxicity import train_toxicity_model, with_toxicity
from draftmill.llm.voters import STANDARD_VOTERS, cast_votes
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import values

SCHEMA = "text string, label int"
INSULTS = [
    "idiots",
    "moron",
    "loser",
    "coward",
    "pathetic",
    "vile",
    "scum",
    "garbage",
    "shut up",
    "grobnik",
]
SLANG = [f"zlork{suffix}" for suffix in ("a", "ish", "o", "ulu", "est", "im")]


def examples(seed: int, count: int, toxic_terms: list[str]) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for index in range(count):
        is_toxic = index % 6 == 0
        words = generate_words(rng, rng.randint(20, 150)) + rng.choices(
            toxic_terms, k=5 * is_toxic
        )
        rng.shuffle(words)
        rows.append((" ".join(words), int(is_toxic)))
    return rows


def accuracy(spark, model, rows: list[tuple]) -> float:
    scored = with_toxicity(documents(spark, rows, SCHEMA), model).collect()
    return np.mean([(row.toxicity >= 0.3) == row.label for row in scored])


@pytest.fixture(scope="module")
def model(spark):
    return train_toxicity_model(
        documents(spark, examples(1, 900, INSULTS) + [(None, None)], SCHEMA).drop(
            "label"
        )
    )


def test_weak_supervision_learns_term_not_covered_by_voters(spark, model):
    assert accuracy(spark, model, examples(2, 300, INSULTS)) >= 0.98
    assert "grobnik" in model.terms
    accuracies = {entry["voter"]: entry["accuracy"] for entry in model.voter_report()}
    assert (
        min(
            accuracies[name]
            for name in (
                "slights",
                "names",
                "contempt",
                "dehumanising",
                "hostile command",
            )
        )
        > 0.9
    )


def test_generalises_to_unseen_slang_from_few_labelled_examples(spark):
    rows = examples(3, 600, SLANG)
    labelled_df = documents(
        spark, rows[:90] + rows[:5] + [(None, 0), ("no label", None)], SCHEMA
    )
    model = train_toxicity_model(
        with_conflicting_columns(documents(spark, rows, SCHEMA).drop("label")),
        labelled_df,
    )
    assert accuracy(spark, model, examples(4, 300, ["zlorkunseen", *SLANG])) >= 0.98


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(5)
    true_labels = rng.random(100_000) < 0.2
    vote_rates = np.where(
        true_labels[:, None], [0.7, 0.6, 0.5, 0.4, 0.1], [0.02, 0.05, 0.1, 0.2, 0.5]
    )
    votes = rng.random(vote_rates.shape) < vote_rates
    votes = np.column_stack(
        [votes, votes[:, 3] ^ (rng.random(len(true_labels)) < 0.02)]
    )
    polarities = np.array([True, True, True, True, False, True])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(patterns, counts, np.full(len(counts), np.nan), polarities)

    true_accuracies = [
        np.mean(true_labels[votes[:, voter]] == polarity)
        for voter, polarity in enumerate(polarities)
    ]
    assert model.accuracies(polarities) == pytest.approx(true_accuracies, abs=0.05)
    assert model.parents[5] == 3 or model.parents[3] == 5
    assert model.correlations()[3, 5] > 0.9 and abs(model.correlations()[0, 1]) < 0.1
    correlated_votes = np.array([[False, False, False, True, False, True]])
    assert model.posterior(correlated_votes)[0] == pytest.approx(
        true_labels[(votes == correlated_votes).all(axis=1)].mean(), abs=0.03
    )


def test_voters_match_their_patterns_and_ignore_isolated_match_in_long_text():
    texts = [
        "You are such an IDIOT",
        "thanks, s**t happens",
        "",
        "trash" + " word" * 600,
    ]
    votes = cast_votes(STANDARD_VOTERS, pa.array(texts))
    matched_voters = [
        {voter.name for voter, vote in zip(STANDARD_VOTERS, row) if vote}
        for row in votes
    ]
    assert matched_voters == [
        {"slights", "personal attack"},
        {"courtesy", "masked word"},
        set(),
        set(),
    ]


def test_term_counts_include_words_and_stems():
    counts = TermCounts.of(pa.array(["Étage, étage! ab", "", "ab"]))
    actual = dict(
        zip(zip(counts.text, counts.terms.take(counts.term).to_pylist()), counts.count)
    )
    assert actual == {
        (0, "étage"): 2,
        (0, "étag*"): 2,
        (0, "étage*"): 2,
        (0, "ab"): 1,
        (2, "ab"): 1,
    }


def test_scores_null_empty_long_and_duplicate_texts(spark, model):
    filler = " ".join(generate_words(random.Random(6), 200_000))
    rows = [(1, None), (2, ""), (3, filler), (4, filler + " pathetic loser scum" * 400)]
    rows += [(None, "vile moron scum")] * 2
    scored = with_toxicity(
        with_conflicting_columns(documents(spark, rows), "toxicity"), model
    )
    assert_conflicting_columns_preserved(scored)
    original, duplicate, null, empty, clean, toxic_suffix = (
        score for _, score in values(scored, "doc_id", "toxicity")
    )
    assert (
        original == duplicate > 0.5
        and 0 < null == empty < 0.1
        and clean < 0.3 < toxic_suffix
    )


def test_empty_training_set_gives_low_toxicity_score(spark):
    empty_df = documents(spark, [], SCHEMA)
    model = train_toxicity_model(empty_df, empty_df)
    assert with_toxicity(documents(spark, [(1, "idiot")]), model).first().toxicity < 0.1
    assert with_toxicity(empty_df, model).collect() == []
