import random
import re
from itertools import combinations

import pytest

from draftmill.functions.literals import create_local_dataframe
from draftmill.operators import edit_distance
from draftmill.plans.basketball.queries import player_identity_clusters
from tests import brute_force
from tests.support import assert_same_rows, read_input_records, values


def mutate_text(rng: random.Random, text: str) -> str:
    for _ in range(rng.randrange(4)):
        index = rng.randrange(len(text) + 1)
        text = (
            text[:index]
            + rng.choice(["", "a", "😀"])
            + text[index + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize("limit", [1, 2])
def test_edit_distance_join_matches_brute_force_across_text_lengths(spark, limit):
    rng = random.Random(limit)
    lengths = [
        0,
        1,
        3,
        8,
        *range(
            edit_distance.MAX_SHORT_TEXT_LENGTH - 2,
            edit_distance.MAX_SHORT_TEXT_LENGTH + 4,
        ),
        131,
    ]
    base_texts = ["".join(rng.choices("abé😀", k=length)) for length in lengths]
    left_texts, right_texts = (
        {mutate_text(rng, base_text) for base_text in base_texts * 10} for _ in range(2)
    )
    pairs_df = edit_distance.edit_distance_join(
        create_local_dataframe(spark, zip(left_texts), "text string"),
        create_local_dataframe(spark, zip(right_texts), "other string"),
        limit,
    )
    candidate_pairs = [
        (left, right)
        for left in left_texts
        for right in right_texts
        if abs(len(left) - len(right)) <= limit
    ]
    distances = [(*pair, brute_force.edit_distance(*pair)) for pair in candidate_pairs]
    assert values(pairs_df) == sorted(row for row in distances if row[2] <= limit)


def test_single_edit_edges_preserve_connected_components(spark):
    rng = random.Random(2)
    texts = {"".join(rng.choices("abcd😀", k=rng.randrange(7))) for _ in range(300)}
    edges = values(
        edit_distance.find_single_edit_edges(
            create_local_dataframe(spark, zip(texts), "text string")
        )
    )
    reference_edges = [
        pair for pair in combinations(texts, 2) if brute_force.edit_distance(*pair) == 1
    ]
    assert brute_force.components(edges) == brute_force.components(reference_edges)


def test_identity_clusters(spark, odd_dir):
    sheet_rows = [
        row for row in read_input_records(odd_dir, "season_sheets") if row["rk"] != "Rk"
    ]
    rows = (
        read_input_records(odd_dir, "basketball_projections")
        + read_input_records(odd_dir, "basketball_stats")
        + sheet_rows
    )
    normalized_names = {}
    for spelling in {row["player"] for row in rows} - {None}:
        tokens = re.sub("[.']", "", brute_force.ascii_fold(spelling).lower()).split()
        has_suffix = len(tokens) > 1 and tokens[-1] in ("jr", "sr", "ii", "iii", "iv")
        normalized_names[spelling] = " ".join(tokens[:-1] if has_suffix else tokens)
    candidate_pairs = [
        (a, b)
        for a, b in combinations(normalized_names, 2)
        if abs(len(normalized_names[a]) - len(normalized_names[b])) <= 1
    ]
    components = brute_force.components(
        (a, b)
        for a, b in candidate_pairs
        if brute_force.edit_distance(normalized_names[a], normalized_names[b]) <= 1
    )
    cluster_names = [
        components.get(spelling, spelling) for spelling in normalized_names
    ]
    expected = [
        {
            "spelling": spelling,
            "normal_name": name,
            "cluster_name": cluster_name,
            "cluster_size": cluster_names.count(cluster_name),
        }
        for (spelling, name), cluster_name in zip(
            normalized_names.items(), cluster_names
        )
    ]
    assert_same_rows(player_identity_clusters(spark, odd_dir), expected)


def test_long_names_with_common_prefix_avoid_candidate_explosion(spark):
    rng = random.Random(5)
    prefix = "".join(rng.choices("abcdefgh", k=50))
    right_texts = [
        prefix + "".join(rng.choices("abcdefghijklmnop", k=12)) for _ in range(150)
    ]
    left_texts = [mutate_text(rng, text) for text in right_texts]
    input_dfs = create_local_dataframe(
        spark, zip(left_texts), "text string"
    ), create_local_dataframe(spark, zip(right_texts), "other string")
    assert edit_distance.generate_candidate_pairs(
        *input_dfs, 2
    ).distinct().count() <= len(left_texts)
    expected = [
        (left, right)
        for left, right in zip(left_texts, right_texts)
        if brute_force.edit_distance(left, right) <= 2
    ]
    assert values(
        edit_distance.edit_distance_join(*input_dfs, 2), "text", "other"
    ) == sorted(expected)
