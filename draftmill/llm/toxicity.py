"""A toxicity classifier trained with weak supervision.

1. Labelling functions (the lexicons and patterns in `voters`) vote on every text. If labelled examples are given,
   more lexicons are mined from them, which extends coverage to languages and slang missing from the built-in lists.
2. A generative model (`label_model`) estimates the voters' accuracies and correlations from the votes on the whole
   corpus, and converts the votes on each text into a probabilistic label.
3. A logistic regression on words and stems is trained on those labels. It learns a separate weight for each term
   and generalizes to terms that no voter covers.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, isnotnull, lit, posexplode, xxhash64

from draftmill.llm.arrays import Adam, sigmoid
from draftmill.llm.frames import sample_texts
from draftmill.llm.label_model import LabelModel
from draftmill.llm.minhash import SimilarityConfig
from draftmill.llm.terms import TermCounts, select_predictive_terms
from draftmill.llm.text import apply_text_kernel
from draftmill.llm.voters import STANDARD_VOTERS, Lexicon, Voter, cast_votes
from draftmill.sources.scratch import intermediates, materialize

# Distinct vote patterns are collected to the driver, so their number is capped at 2 ** MAX_VOTERS.
MAX_VOTERS = 20
MINED_LEXICONS = 8

_NUM_BANDS = 5
_MAX_MINED_TERMS = 512
_MIN_CORPUS_WEIGHT = 250
_TRAINING_STEPS = 600
_REGULARIZATION_STRENGTH = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """The classifier's `terms`, `weights` and `bias`, with the voters and label model used to train it."""

    voters: Sequence[Voter]
    label_model: LabelModel
    terms: list[str]
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        counts = TermCounts.of(texts, self.terms)
        return sigmoid(
            np.bincount(
                counts.text, counts.strength * self.weights[counts.term], len(texts)
            )
            + self.bias
        )

    def voter_report(self) -> list[dict]:
        """Return each voter's estimated accuracy, the voter it depends on most, and their correlation."""
        accuracies = self.label_model.accuracies(_get_voter_polarities(self.voters))
        correlations = self.label_model.correlations()
        return [
            {
                "voter": voter.name,
                "accuracy": float(accuracies[index]),
                "depends_on": self.voters[parent].name if parent != index else None,
                "correlation": (
                    float(correlations[index, parent]) if parent != index else None
                ),
            }
            for index, (voter, parent) in enumerate(
                zip(self.voters, self.label_model.parents)
            )
        ]


def train_toxicity_model(
    docs: DataFrame,
    examples: DataFrame | None = None,
    voters: Sequence[Voter] = STANDARD_VOTERS,
    sample_size: int = 10_000,
    max_terms: int = 1024,
    seed: int = 0,
    text: str = "text",
) -> ToxicityModel:
    """Train a model from the votes on all `docs` and optional `examples` (text, label), where label 1 is toxic.

    Up to about `sample_size` distinct examples are used. They anchor the label model, and their posterior is fixed
    to their label. The classifier has up to `max_terms` terms and is fitted on those examples plus a sample of up to
    about `sample_size` of the `docs`.

    Unlabelled examples are ignored, and duplicate texts count once, with their mean label. If there is no training
    text, the model scores every text near 0.
    """
    if not 0 < len(voters) <= MAX_VOTERS:
        raise ValueError(f"there must be 1 to {MAX_VOTERS} voters")
    corpus = docs.select(
        col(text).alias("text"), lit(None).cast("double").alias("label")
    )
    examples = (
        corpus.limit(0) if examples is None else examples.filter(isnotnull("label"))
    )
    with intermediates():
        examples = materialize(
            _sample_without_near_duplicates(examples, sample_size, seed)
        )
        voters = [
            *voters,
            *_mine_lexicons(examples, min(MINED_LEXICONS, MAX_VOTERS - len(voters))),
        ]
        label_model = _fit_label_model(corpus.union(examples), voters)

        posterior = apply_text_kernel(
            "text",
            lambda texts: pa.array(label_model.posterior(cast_votes(voters, texts))),
            "double",
        )
        unlabelled_df = _sample_without_near_duplicates(
            corpus, sample_size, seed + 1
        ).join(examples, "text", "left_anti")
        training_df = materialize(unlabelled_df.withColumn("label", posterior)).union(
            examples
        )
        terms = select_predictive_terms(training_df, max_terms, min_precision=0.5)
        return ToxicityModel(
            voters,
            label_model,
            terms,
            *_fit_classifier(training_df, terms, 2 * sample_size),
        )


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, output: str = "toxicity", text: str = "text"
) -> DataFrame:
    """Add each text's toxicity probability as `output`, replacing any existing column of that name.

    The score depends only on the full, untruncated text, so identical texts get identical scores. A null or empty
    text scores the same as one with no predictive terms. All rows are preserved, including duplicates, and empty
    input gives empty output.
    """
    return docs.withColumn(
        output,
        apply_text_kernel(
            text, lambda texts: pa.array(model.probabilities(texts)), "double"
        ),
    )


def _get_voter_polarities(voters: Sequence[Voter]) -> np.ndarray:
    return np.array([voter.says_toxic for voter in voters])


def _sample_without_near_duplicates(
    df: DataFrame, sample_size: int, seed: int
) -> DataFrame:
    """Sample texts, keeping about one from each group of near-duplicates.

    Without deduplication, every word of a frequently copied toxic text would appear predictive. A text is kept
    only if it has the lowest hash among the texts that share any band of its MinHash signature.
    """
    sample = materialize(
        sample_texts(df, sample_size, seed).withColumn("draw", xxhash64("text"))
    )
    signatures = sample.select(
        "draw",
        SimilarityConfig()
        .sketch("text", 2 * _NUM_BANDS, seed)
        .signature.alias("signature"),
    )
    bands = array(
        *(F.slice("signature", 2 * band + 1, 2) for band in range(_NUM_BANDS))
    )
    bucket_minima = (
        signatures.select("draw", posexplode(bands))
        .groupBy("pos", "col")
        .agg(F.min("draw").alias("draw"))
    )
    return sample.join(
        bucket_minima.groupBy("draw").count().filter(col("count") == _NUM_BANDS),
        "draw",
        "left_semi",
    ).drop("draw")


def _mine_lexicons(examples: DataFrame, max_lexicons: int) -> list[Lexicon]:
    """Build up to `max_lexicons` lexicons from the terms that predict toxicity in the examples.

    The more predictive half of the terms gets separate lexicons so that the label model can weight them higher.
    """
    terms = select_predictive_terms(examples, _MAX_MINED_TERMS, min_precision=0.8)
    lexicons_per_tier = max_lexicons // 2
    tiers = {"clear": terms[: len(terms) // 2], "likely": terms[len(terms) // 2 :]}
    return [
        Lexicon(f"{name} terms {index + 1}", tier_terms[index::lexicons_per_tier])
        for name, tier_terms in tiers.items()
        for index in range(min(lexicons_per_tier, len(tier_terms)))
    ]


def _fit_label_model(df: DataFrame, voters: Sequence[Voter]) -> LabelModel:
    bit_masks = 1 << np.arange(len(voters))
    pattern = apply_text_kernel(
        "text", lambda texts: pa.array(cast_votes(voters, texts) @ bit_masks), "long"
    )
    patterns = (
        df.select(pattern, F.round("label"))
        .toDF("pattern", "label")
        .groupBy("pattern", "label")
        .count()
    )
    patterns = patterns.toArrow().sort_by(
        [("pattern", "ascending"), ("label", "ascending")]
    )
    votes = patterns["pattern"].to_numpy()[:, None] & bit_masks > 0
    counts = patterns["count"].to_numpy().astype(float)
    labels = patterns["label"].to_numpy()
    # Downweight unlabelled rows so that a large corpus cannot dominate the labelled examples (Nigam et al., 2000).
    is_unlabelled = np.isnan(labels)
    if is_unlabelled.any() and not is_unlabelled.all():
        counts[is_unlabelled] *= min(
            max(counts[~is_unlabelled].sum(), _MIN_CORPUS_WEIGHT)
            / counts[is_unlabelled].sum(),
            1,
        )
    return LabelModel.fit(votes, counts, labels, _get_voter_polarities(voters))


def _fit_classifier(
    training_df: DataFrame, terms: list[str], max_rows: int
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression on soft labels. Weights are non-negative, so padding cannot offset toxic terms."""

    def extract_features(texts: pa.Array) -> pa.Array:
        counts = TermCounts.of(texts, terms)
        entries = pa.StructArray.from_arrays(
            [counts.term.astype("i"), counts.strength.astype("f")], ["term", "strength"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(counts.text, np.arange(len(texts) + 1)).astype("i"), entries
        )

    features = apply_text_kernel(
        "text", extract_features, "array<struct<term: int, strength: float>>"
    )
    dataset = training_df.select(
        features.alias("cells"), "label", xxhash64("text").alias("draw")
    )
    dataset = dataset.orderBy("draw").limit(max_rows).toArrow()
    labels, features = dataset["label"].to_numpy(), dataset["cells"].combine_chunks()
    text_ids = np.repeat(np.arange(len(labels)), features.value_lengths().to_numpy())
    term_ids, strengths = (field.to_numpy() for field in features.flatten().flatten())

    weights = np.zeros(len(terms))
    bias = np.full(1, -4.0)
    weight_optimizer = Adam([weights], rate=0.5)
    bias_optimizer = Adam([bias], rate=0.05)
    for _ in range(_TRAINING_STEPS):
        errors = (
            sigmoid(
                np.bincount(text_ids, strengths * weights[term_ids], len(labels)) + bias
            )
            - labels
        )
        weight_optimizer.step(
            np.bincount(term_ids, strengths * errors[text_ids], len(terms))
            + _REGULARIZATION_STRENGTH * (1 + weights / 10)
        )
        bias_optimizer.step(errors.sum(keepdims=True))
        np.maximum(weights, 0, out=weights)
    return weights, float(bias[0])
