"""Test secret detection and redaction. All credentials are fake and come from a seeded random generator."""

import hashlib
import random
from string import ascii_letters, digits

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import col, lit

from draftmill.llm.forest import Forest
from draftmill.llm.secrets import (
    DICTIONARY,
    extract_features,
    redact_secrets,
    scan_secrets,
    find_secret_candidates,
    train_secret_model,
)
from draftmill.sources.scratch import materialize
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, values

FINDINGS_SCHEMA = "value string, before string, after string, path string, label int"
SCHEMA = "doc_id long, text string, source string"
FAKE_SECRET_KEY = "".join(random.Random(0).choices(ascii_letters + digits, k=32))


def findings(seed: int, count: int) -> list[tuple]:
    """Generate labelled findings, including a false positive per feature group that only that group can rule out."""
    rng = random.Random(seed)
    rows = []
    for _ in range(count):
        alphabet = rng.choice([ascii_letters + digits, "abcdef" + digits])
        key = "".join(rng.choices(alphabet, k=rng.randint(24, 40)))
        rows += [
            (key, 'token = "', '"', "app/main.py", 1),
            (key, "password: '", "'", None, 1),
            (key, 'commit = "', '"', "app/main.py", 0),
            (key, 'token = "', '"', "tests/login.py", 0),
            ("_".join(rng.sample(DICTIONARY, 5)), 'token = "', '"', "app/main.py", 0),
            (rng.choice("x0A") * len(key), 'token = "', '"', "app/main.py", 0),
        ]
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = findings(1, 100) + [
        (None, None, None, None, 0),
        (FAKE_SECRET_KEY, "", "", "", None),
    ]
    return train_secret_model(documents(spark, rows, FINDINGS_SCHEMA), trees=15)


def test_rejects_false_positives_in_unseen_findings(spark, model):
    unseen = findings(2, 30)
    rows = [
        (doc_id, f"so {before}{value}{after} on", path)
        for doc_id, (value, before, after, path, _) in enumerate(unseen)
    ]
    report = scan_secrets(documents(spark, rows, SCHEMA), model)
    assert values(report, "doc_id", "is_secret") == [
        (doc_id, bool(row[-1])) for doc_id, row in enumerate(unseen)
    ]
    assert not any(
        keyword in get_executed_plan(report)
        for keyword in ("Python", "Pandas", "Arrow", "UDF")
    )


def test_vote_share_expression_matches_mllib_trees(spark):
    rng = random.Random(3)
    points = [[rng.random() for _ in range(4)] for _ in range(200)]
    rows = [
        (point, float(point[0] * point[1] + rng.gauss(0, 0.1) > 0.25))
        for point in points
    ]
    train_df = materialize(
        documents(spark, rows, "features array<double>, label double").coalesce(1)
    )
    classifier = RandomForestClassifier(
        numTrees=5, maxDepth=4, featureSubsetStrategy="onethird", seed=9
    )
    trees = classifier.fit(
        train_df.withColumn("features", array_to_vector("features"))
    ).trees
    vote_shares = train_df.select(
        "features", Forest.fit(train_df, 5, 4, 9).vote_share(col("features"))
    ).take(40)
    assert all(
        share == sum(tree.predict(Vectors.dense(point)) for tree in trees) / 5
        for point, share in vote_shares
    )


def test_extracts_candidate_features(spark):
    features = extract_features(
        *map(lit, ("myToken123aa", "API_KEY = '", "' # example", "docs/a.md")),
        ["token"],
    )
    row = (
        spark.range(1)
        .select(*(column.alias(name) for name, column in features.items()))
        .first()
    )
    assert (row.length, row.distinct_characters, row.dictionary_coverage) == (
        12,
        11,
        pytest.approx(5 / 12),
    )
    assert (
        row.case_changes,
        row.letter_digit_changes,
        row.repeats,
        row.successors,
    ) == (2 / 12, 2 / 12, 1 / 12, 2 / 12)
    assert (
        row.example_path
        and row.follows_credential_word
        and row.near_example_word
        and row.assigned
    )
    assert not row.settings_path and not row.follows_identifier_word


def test_candidates_include_offset_and_context(spark):
    text = f"é😀\x00 aws_secret_access_key = {FAKE_SECRET_KEY}==\npw:'a.b!c#d$' 'not quoted value'"
    candidates = (
        find_secret_candidates(documents(spark, [(1, text, None)], SCHEMA))
        .orderBy("start")
        .collect()
    )
    assert [row.value for row in candidates] == [
        "aws_secret_access_key",
        f"{FAKE_SECRET_KEY}==",
        "a.b!c#d$",
    ]
    assert [row.start for row in candidates] == [
        text.index(row.value) for row in candidates
    ]
    assert candidates[1].before.endswith("access_key = ") and candidates[
        1
    ].after.startswith("\npw:'a.b")


def test_scans_null_empty_long_and_duplicate_texts(spark, model):
    leak = f'token = "{FAKE_SECRET_KEY}"'
    filler = "word " * 400_000
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, filler + leak, "app"),
        (4, "x" * 100_000, "app"),
    ]
    rows += [(None, leak, None)] * 2
    docs = with_conflicting_columns(
        documents(spark, rows, SCHEMA), "path", "value", "score"
    )
    digest = hashlib.sha256(FAKE_SECRET_KEY.encode()).hexdigest()
    assert values(
        scan_secrets(docs, model).where("is_secret"),
        "doc_id",
        "start",
        "length",
        "sha256",
    ) == [
        (None, 9, 32, digest),
        (3, len(filler) + 9, 32, digest),
    ]
    assert scan_secrets(documents(spark, [], SCHEMA), model).isEmpty()


def test_redaction_masks_only_real_secrets(spark, model):
    benign_text = f'\x00commit = "{FAKE_SECRET_KEY}"'
    rows = [
        (1, f'token = "{FAKE_SECRET_KEY}", commit = "{FAKE_SECRET_KEY}"', "app"),
        (2, benign_text, None),
        (3, None, None),
        (4, "", None),
    ]
    redacted = redact_secrets(
        with_conflicting_columns(documents(spark, rows, SCHEMA)), model
    )
    assert_conflicting_columns_preserved(redacted)
    masked_text = f'token = "<SECRET>", commit = "{FAKE_SECRET_KEY}"'
    assert values(redacted, "doc_id", "text") == [
        (1, masked_text),
        (2, benign_text),
        (3, None),
        (4, ""),
    ]


def test_empty_training_set_flags_every_candidate(spark):
    model = train_secret_model(documents(spark, [], FINDINGS_SCHEMA))
    assert values(
        scan_secrets(documents(spark, [(1, "x" * 20, None)], SCHEMA), model), "score"
    ) == [(1.0,)]
