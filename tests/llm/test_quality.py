import random

import numpy as np
import pyarrow as pa
import pytest

from draftmill.llm.arrays import sigmoid
from draftmill.llm.quality import (
    Network,
    fit_temperature,
    train_quality_model,
    with_quality,
)
from draftmill.llm.word_vectors import WordVectors
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import values

SCHEMA = "text string, label int"


def examples(seed: int, count: int) -> list[tuple]:
    """Generate (text, label) rows of clean prose (1) and prose corrupted in one of three ways (0)."""
    rng = random.Random(seed)
    corruptions = [
        " | ".join,
        "!!! ".join,
        lambda words: " ".join(word for word in words for _ in range(3)),
    ]
    formatters = [(" ".join, 1)] * 3 + [(corrupt, 0) for corrupt in corruptions]
    return [
        (formatter(generate_words(rng, rng.randint(30, 120))), label)
        for formatter, label in rng.choices(formatters, k=count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark,
        examples(1, 400) + [(None, 0), ("no label", None), *[("copy", 1)] * 200],
        SCHEMA,
    )
    return train_quality_model(docs, docs, sample_size=500)


def test_classifies_unseen_texts_accurately(spark, model):
    scored = with_quality(documents(spark, examples(2, 200), SCHEMA), model).collect()
    assert np.mean([(row.quality >= 0.5) == row.label for row in scored]) >= 0.97


def test_words_with_same_context_get_similar_vectors(spark):
    rows = [(1, "the cat sleeps"), (2, "the dog sleeps")] + [
        (3, f"w{n} w{n + 1} tax w{n + 2}") for n in range(50)
    ]
    vectors = WordVectors.learn(documents(spark, rows))
    cat, dog, tax = vectors.pooled(pa.array(["cat", "dog", "tax"]))[:, :64]
    assert cat @ dog > cat @ tax + 0.5
    assert (
        WordVectors.learn(documents(spark, rows[::-1]).repartition(5)).table
        == vectors.table
    ).all()


def test_chunked_pooling_covers_every_word_of_long_text(model):
    words = generate_words(random.Random(3), 9000)
    word_vectors = model.vectors.pooled(pa.array(words))[:, :64].astype(float)
    lag_products = [
        np.vdot(word_vectors[:-lag], word_vectors[lag:]) / len(words)
        for lag in (1, 2, 3)
    ]
    pooled = model.vectors.pooled(pa.array([" ".join(words)]))[0]
    assert pooled[:131] == pytest.approx(
        [*word_vectors.mean(axis=0), *word_vectors.std(axis=0), *lag_products], abs=1e-3
    )


def test_hidden_layer_learns_nonlinear_decision_boundary():
    inputs = np.random.default_rng(4).normal(size=(1000, 2))
    labels = (inputs.prod(axis=1) > 0).astype(float)
    assert (
        np.mean(
            (Network.fit(inputs, labels, units=16, seed=0).logits(inputs) > 0) == labels
        )
        > 0.95
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(5)
    logits = rng.normal(0, 2, 20_000)
    assert fit_temperature(
        3 * logits, rng.random(len(logits)) < sigmoid(logits)
    ) == pytest.approx(3, rel=0.07)


def test_scores_null_empty_long_and_duplicate_texts(spark, model):
    rng = random.Random(6)
    text_with_junk_suffix = " ".join(generate_words(rng, 5000)) + " | ".join(
        generate_words(rng, 200_000)
    )
    rows = [
        (1, None),
        (2, ""),
        (3, text_with_junk_suffix),
        (None, "twice"),
        (None, "twice"),
    ]
    scored = with_quality(
        with_conflicting_columns(documents(spark, rows), "quality"), model
    )
    assert_conflicting_columns_preserved(scored)
    original, duplicate, null, empty, junk = (
        score for _, score in values(scored, "doc_id", "quality")
    )
    assert (
        original == pytest.approx(duplicate)
        and null == pytest.approx(empty)
        and 0 <= empty <= 1
        and junk < 0.5
    )


def test_empty_training_set_gives_neutral_score(spark):
    empty_df = documents(spark, [], SCHEMA)
    model = train_quality_model(empty_df, empty_df)
    assert values(with_quality(documents(spark, [(1, "text")]), model), "quality") == [
        (0.5,)
    ]
    assert with_quality(empty_df, model).collect() == []
