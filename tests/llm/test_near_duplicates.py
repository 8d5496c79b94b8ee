import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from draftmill.llm.components import find_connected_components
from draftmill.llm.crowds import crowd_links
from draftmill.llm.hamming import MultiIndex
from draftmill.llm.minhash import SimilarityConfig
from draftmill.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from draftmill.operators.joins import lookup_join
from draftmill.sources.scratch import materialize
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    replace_random_words,
    generate_words,
    with_conflicting_columns,
)
from tests.support import values


def shingle_set(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def brute_force(rows: list[tuple], config: SimilarityConfig) -> list[tuple]:
    shingles = {
        doc_id: shingle_set(text, config.shingle_words) for doc_id, text in rows
    }
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    threshold = Fraction(str(config.threshold))
    for a, b in combinations(shingles, 2):
        if (overlap := len(shingles[a] & shingles[b])) and overlap >= threshold * len(
            shingles[a] | shingles[b]
        ):
            clusters.update(dict.fromkeys(merged := clusters[a] | clusters[b], merged))
    return sorted(
        (
            doc_id,
            len(shingles[doc_id]),
            min(clusters[doc_id]),
            doc_id == min(clusters[doc_id]),
        )
        for doc_id in shingles
    )


@pytest.fixture(scope="module")
def rows():
    """Generate duplicates, near-threshold pairs, a revision chain, two loose clusters and texts sharing a passage."""
    rng = random.Random(4)
    texts = [generate_words(rng, 100)] * 40
    for edits in range(40):
        texts += [
            original := generate_words(rng, 200),
            replace_random_words(rng, original, edits // 4),
        ]
    for _ in range(25):
        texts.append(replace_random_words(rng, texts[-1], 3))
    template_a = generate_words(rng, 150)
    template_b = generate_words(rng, 150)
    passage = generate_words(rng, 80)
    texts += [
        replace_random_words(rng, template_a, rng.randint(0, 8))[
            rng.choice([0, 0, 9]) :
        ]
        for _ in range(150)
    ]
    texts += [
        replace_random_words(rng, template_b, rng.randint(2, 3)) for _ in range(60)
    ]
    texts += [passage + generate_words(rng, rng.randint(5, 40)) for _ in range(80)]
    rng.shuffle(texts)
    return list(
        enumerate(
            rng.choice([str, str.upper])(rng.choice(" \n").join(text)) for text in texts
        )
    )


@pytest.mark.parametrize(
    "resemblance", [SimilarityConfig(3, 0.85), SimilarityConfig(5, 0.8)]
)
def test_clusters_match_brute_force(spark, rows, resemblance, many_partitions):
    assert values(
        cluster_near_duplicates(documents(spark, rows), resemblance)
    ) == brute_force(rows, resemblance)


def test_splitting_large_group_into_blocks_preserves_connectivity(spark, rows):
    config = SimilarityConfig(3, 0.85)
    shingle_sets = documents(spark, rows).select(
        col("doc_id").alias("node"), config.shingles("text").alias("shingles")
    )
    edges = crowd_links(materialize(shingle_sets), config, block_shingles=15_000)
    expected = [
        (doc_id, component_id)
        for doc_id, _, component_id, is_canonical in brute_force(rows, config)
        if not is_canonical
    ]
    assert values(find_connected_components(edges)) == expected
    assert edges.count() < 5 * len(rows)


@pytest.mark.parametrize("max_broadcast_keys", [0, 100])
def test_similarity_threshold_is_inclusive(
    spark, configure, monkeypatch, max_broadcast_keys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(
        "draftmill.llm.near_duplicates.MAX_BROADCAST_KEYS", max_broadcast_keys
    )
    words = [f"w{index}" for index in range(100)]
    other_words = [f"v{index}" for index in range(100)]
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:85])),
        (3, " ".join(other_words)),
        (4, " ".join(other_words[:84])),
    ]
    clusters = cluster_near_duplicates(
        documents(spark, rows), SimilarityConfig(1, 0.85)
    )
    assert values(clusters, "doc_id", "component_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
    ]


@pytest.mark.parametrize("chunk_errors", [0, 1, 2])
def test_every_error_pattern_within_radius_leaves_a_matching_mask(chunk_errors):
    masks = [set(mask) for mask in MultiIndex(14, 5, chunk_errors).masks()]
    assert all(
        any(mask.isdisjoint(errors) for mask in masks)
        for errors in combinations(range(14), 5)
    )


@pytest.mark.parametrize("max_bucket", [1000, 5])
def test_join_returns_each_pair_within_radius_or_flags_both_nodes(
    spark, max_bucket, many_partitions
):
    rng = np.random.default_rng(5)
    signatures = rng.integers(0, 50, (40, 24))[rng.integers(0, 40, 300)]
    signatures = np.where(
        rng.random(signatures.shape) < 0.15,
        rng.integers(50, 99, signatures.shape),
        signatures,
    )
    candidates = MultiIndex(24, 6, max_bucket=max_bucket).join(
        documents(
            spark, enumerate(signatures.tolist()), "node long, signature array<short>"
        )
    )
    overflow_nodes = {node for node, in candidates.crowded.collect()}
    pairs_within_radius = [
        (a, b)
        for a, b in combinations(range(300), 2)
        if (signatures[a] != signatures[b]).sum() <= 6
    ]
    assert (
        values(candidates.pairs)
        == [pair for pair in pairs_within_radius if not overflow_nodes.issuperset(pair)]
        != []
    )
    assert bool(overflow_nodes) == (max_bucket == 5)


def test_detects_oversized_buckets_without_per_entry_lookups(spark, monkeypatch):
    lookup_row_counts = []

    def spy_lookup_join(*args):
        joined = lookup_join(*args)
        lookup_row_counts.append(joined.count())
        return joined

    monkeypatch.setattr("draftmill.llm.hamming.lookup_join", spy_lookup_join)
    signatures = [
        (node, [node if index == node % 24 else -1 for index in range(24)])
        for node in range(2000)
    ]
    candidates = MultiIndex(24, 6).join(
        documents(spark, signatures, "node long, signature array<short>")
    )
    assert (
        values(candidates.crowded) == [(node,) for node in range(2000)]
        and candidates.pairs.isEmpty()
    )
    assert sum(lookup_row_counts) < 2000


@pytest.mark.parametrize("batch_rows", [3, 7])
def test_bucket_size_limit_applies_across_arrow_batches(spark, configure, batch_rows):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)})
    groups = [range(0, 5), range(10, 16), range(20, 43)]
    signatures = [(node, [group.start] * 4) for group in groups for node in group]
    candidates = MultiIndex(4, 0, 0, max_bucket=5).join(
        documents(spark, signatures, "node long, signature array<short>")
    )
    assert values(candidates.pairs) == list(combinations(groups[0], 2))
    assert values(candidates.crowded) == [
        (node,) for group in groups[1:] for node in group
    ]


def test_signature_distances_are_binomial_and_within_radius(spark):
    texts = [[f"w{pair_id}.{index}" for index in range(100)] for pair_id in range(1000)]
    pairs = documents(
        spark,
        [(" ".join(words), " ".join(words[:85])) for words in texts],
        "a string, b string",
    )
    config = SimilarityConfig(1, 0.85)
    signatures = np.array(
        pairs.select(
            *(config.sketch(column, 128, 0).signature for column in "ab")
        ).collect()
    )
    distances = (signatures[:, 0] != signatures[:, 1]).sum(axis=1)
    assert distances.mean() == pytest.approx(128 * 0.15, rel=0.03)
    assert distances.var() == pytest.approx(128 * 0.15 * 0.85, rel=0.15)
    assert distances.max() < config.radius(128, 1e-6)


def test_handles_edge_case_rows(spark):
    words = [f"w{index}" for index in range(300_000)]
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "Two words"),
        (5, "Two words"),
        (None, "two\twords"),
    ]
    rows += [
        (6, "É"),
        (7, "é"),
        (7, "another text of this id"),
        (8, " ".join(words)),
        (9, " ".join(words[1000:])),
    ]
    rows += [(10, " ".join(words[:200_000]))]
    docs = with_conflicting_columns(documents(spark, rows), "kept")
    assert values(cluster_near_duplicates(docs)) == [
        (None, 1, 5, False),
        *[(doc_id, 0, doc_id, True) for doc_id in (1, 2, 3, 4)],
        *[(doc_id, 1, doc_id, True) for doc_id in (5, 5, 6, 7, 7)],
        (8, 299_996, 8, True),
        (9, 298_996, 8, False),
        (10, 199_996, 10, True),
    ]
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns and [
        doc_id for doc_id, in values(deduplicated, "doc_id")
    ] == [1, 2, 3, 4, 5, 6, 7, 7, 8, 10]
    assert_conflicting_columns_preserved(deduplicated)


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()
