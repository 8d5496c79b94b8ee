"""Scanning texts for credentials, with built-in functions only.

A generous pattern proposes candidates, most of which are long words, checksums, identifiers and placeholders. A
random forest, trained on findings that someone has labelled, removes those. It sees a candidate's length, how its
characters follow each other, how much of it is dictionary words, the path of its document and the words around it.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from string import ascii_lowercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    inline,
    lit,
    nullif,
    regexp_count,
    regexp_replace,
    replace,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from draftmill.llm.forest import Forest
from draftmill.llm.frames import row_key
from draftmill.sources.scratch import intermediates, materialize

# A quoted value that is assigned to something, or a long run of the characters that encoded keys are made of.
CANDIDATE_PATTERN = (
    r"""(?<=["'])(?<=[=:] ?.)[^\s"'\x00]{8,}+(?=["'])|[A-Za-z0-9+/_-]{16,}+={0,2}"""
)
CONTEXT_CHARACTERS = 48

# Words that placeholders and identifiers are commonly made of.
DICTIONARY = """
    access account admin api application auth build cache change class client code config connection create data
    database default delete demo dummy enter env error example factory fake field file from get handler here home
    http index insert item key lib list local login main manager message model module name none number object
    package pass password path placeholder private project public put redacted replace request response result
    sample secret server service session set share source string system table test text the this todo token type
    update user util value version with your
""".split()

# Words near a candidate, and parts of a path, that hint at what the candidate is.
CREDENTIAL_WORDS = (
    "auth",
    "bearer",
    "credential",
    "key",
    "passw",
    "pwd",
    "secret",
    "token",
)
IDENTIFIER_WORDS = (
    "checksum",
    "commit",
    "digest",
    "etag",
    "fingerprint",
    "hash",
    "id",
    "md5",
    "revision",
    "sha",
)
EXAMPLE_WORDS = ("dummy", "example", "fake", "placeholder", "replace", "sample")
EXAMPLE_PATHS = (
    "doc",
    "example",
    "fixture",
    "mock",
    "readme",
    "sample",
    "test",
    "tutorial",
)
SETTINGS_PATHS = ("conf", "credential", "deploy", "env", "prod", "secret", "setting")

# How some widely used services begin the keys that they issue.
ISSUER_PREFIXES = ("AIza", "AKIA", "ASIA", "ghp_", "glpat-", "sk_live_", "xoxb-")

_DELIMITER = "\x00"


@dataclass(frozen=True)
class SecretModel:
    forest: Forest
    dictionary: Sequence[str]

    def score(
        self, value: Column, before: Column, after: Column, path: Column
    ) -> Column:
        """The share of the trees that take a candidate for a real secret."""
        return self.forest.vote_share(
            _feature_array(value, before, after, path, self.dictionary)
        )


def extract_features(
    value: Column,
    before: Column,
    after: Column,
    path: Column,
    dictionary: Sequence[str],
) -> dict[str, Column]:
    """What the forest knows about a candidate, by name. Nulls count as empty."""
    value, before, after, path = (
        coalesce(part, lit("")) for part in (value, before, after, path)
    )
    lower, before, after, path = map(F.lower, (value, before, after, path))
    length = greatest(F.length(value), lit(1))

    def rate(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern)) / length

    successive = "|".join(
        f"{one}(?={other})"
        for run in (ascii_lowercase, digits)
        for one, other in pairwise(run)
    )
    return {
        "length": length,
        "distinct_characters": size(array_distinct(split(value, ""))),
        "digits": rate(value, "[0-9]"),
        "hexadecimal": rate(lower, "[0-9a-f]"),
        "separators": rate(value, "[-_./]"),
        "letter_digit_changes": rate(lower, "[a-z](?=[0-9])|[0-9](?=[a-z])"),
        "case_changes": rate(value, "[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "consonant_pairs": rate(lower, "[a-z&&[^aeiouy]](?=[a-z&&[^aeiouy]])"),
        "repeats": rate(value, r"(.)(?=\1)"),
        "successors": rate(lower, successive),
        "issuer_prefix": value.rlike(rf"\A(?:{'|'.join(ISSUER_PREFIXES)})"),
        "dictionary_coverage": 1
        - F.length(regexp_replace(lower, _build_alternation_pattern(dictionary), ""))
        / length,
        "example_path": path.rlike(
            f"(?<![a-z]){_build_alternation_pattern(EXAMPLE_PATHS)}"
        ),
        "settings_path": path.rlike(
            f"(?<![a-z]){_build_alternation_pattern(SETTINGS_PATHS)}"
        ),
        "follows_credential_word": before.rlike(
            rf"{_build_alternation_pattern(CREDENTIAL_WORDS)}\w*\W*\z"
        ),
        "follows_identifier_word": before.rlike(
            rf"(?<![a-z]){_build_alternation_pattern(IDENTIFIER_WORDS)}\d*\W*\z"
        ),
        "near_example_word": concat_ws(" ", before, after).rlike(
            _build_alternation_pattern(EXAMPLE_WORDS)
        ),
        "assigned": before.rlike(r"""[=:]\s*["']?\z"""),
    }


def train_secret_model(
    findings: DataFrame,
    dictionary: Sequence[str] = DICTIONARY,
    sample_size: int = 20_000,
    trees: int = 40,
    depth: int = 10,
    seed: int = 0,
) -> SecretModel:
    """Train on at most `sample_size` distinct findings `(value, before, after, path, label)`; label 1 is real.

    These are the columns of `secret_candidates`, once someone has labelled its rows. Findings without a label
    are ignored. With none left, the model takes every candidate for a secret.
    """
    parts = [col(name) for name in ("value", "before", "after", "path")]
    labelled = (
        findings.select(*parts, col("label").cast("double"))
        .dropna(subset="label")
        .distinct()
    )
    sample = labelled.orderBy(xxhash64(*parts, "label", lit(seed))).limit(sample_size)
    with intermediates():
        examples = materialize(
            sample.select(_feature_array(*parts, dictionary).alias("features"), "label")
        )
        return SecretModel(Forest.fit(examples, trees, depth, seed), dictionary)


def find_secret_candidates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", path: str = "source"
) -> DataFrame:
    """One row per candidate: the id, `path`, `start` in characters from 0, `value`, and the text `before` and `after`.

    Texts are searched whole, in time linear in their length, and only candidates are shuffled. A null or empty text
    has none. Ids and paths may be null, repeated rows give their candidates once, and other columns are ignored.
    """
    cut = docs.select(
        row_key(key, path, text),
        key,
        col(path).cast("string"),
        _split_on_candidates(text),
    )
    cut = cut.toDF("row_key", "id", "path", "pieces")
    described = transform(array("pieces"), _extract_candidates)[0]
    found = cut.select("row_key", "id", "path", inline(described)).distinct()
    so_far = Window.partitionBy("row_key").orderBy("place")
    start = F.sum(col("gap") + F.length("value")).over(so_far) - F.length("value")
    return found.select(
        col("id").alias(key), "path", start.alias("start"), "value", "before", "after"
    )


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    threshold: float = 0.5,
    key: str = "doc_id",
    text: str = "text",
    path: str = "source",
) -> DataFrame:
    """Judge all `secret_candidates`: the id, `start`, `length`, `sha256` of the value, `score` and `is_secret`.

    The report does not hold the values themselves, so it can be passed around. A score exactly at the threshold
    counts as a secret. Odd rows are treated as in `secret_candidates`, and an empty table gives no rows.
    """
    found = find_secret_candidates(
        docs.select(key, text, path).toDF("id", "text", "path"), "id", "text", "path"
    )
    score = model.score(*map(col, ("value", "before", "after", "path"))).alias("score")
    digest = sha2("value", 256).alias("sha256")
    report = found.select(
        col("id").alias(key), "start", F.length("value").alias("length"), digest, score
    )
    return report.withColumn("is_secret", col("score") >= threshold)


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    mask: str = "<SECRET>",
    threshold: float = 0.5,
    text: str = "text",
    path: str = "source",
) -> DataFrame:
    """All rows, with `mask` for whatever `scan_secrets` takes for a secret. Nothing is shuffled.

    A null text stays null, and a text without secrets stays as it is. In any other, NUL becomes a space.
    """

    def redacted(pieces: Column) -> Column:
        def shown(piece: Column, place: Column) -> Column:
            score = model.score(
                piece, *_extract_context(pieces, place), col(path).cast("string")
            )
            return (
                when(place % 2 == 0, piece)
                .when(score < threshold, piece)
                .otherwise(lit(mask))
            )

        return array_join(nullif(transform(pieces, shown), pieces), "")

    return docs.withColumn(
        text, coalesce(transform(array(_split_on_candidates(text)), redacted)[0], text)
    )


def _split_on_candidates(text: str) -> Column:
    """The text cut so that the candidates are at the odd places. NUL, which marks the cuts, becomes a space."""
    unmarked = replace(text, lit(_DELIMITER), lit(" "))
    return split(
        regexp_replace(unmarked, CANDIDATE_PATTERN, f"{_DELIMITER}$0{_DELIMITER}"),
        _DELIMITER,
    )


def _extract_candidates(pieces: Column) -> Column:
    def described(place: Column) -> Column:
        before, after = _extract_context(pieces, place)
        gap = F.length(pieces[place - 1])
        fields = {
            "place": place,
            "gap": gap,
            "value": pieces[place],
            "before": before,
            "after": after,
        }
        return struct(*(field.alias(name) for name, field in fields.items()))

    places = F.filter(
        transform(pieces, lambda _, place: place), lambda place: place % 2 == 1
    )
    return transform(places, described)


def _extract_context(pieces: Column, place: Column) -> tuple[Column, Column]:
    """The text just before and after a candidate, up to the second candidate on either side."""
    earlier = concat_ws("", *(get(pieces, place - step) for step in (3, 2, 1)))
    later = concat_ws("", *(get(pieces, place + step) for step in (1, 2, 3)))
    return substring(earlier, -CONTEXT_CHARACTERS, CONTEXT_CHARACTERS), substring(
        later, 1, CONTEXT_CHARACTERS
    )


def _feature_array(
    value: Column,
    before: Column,
    after: Column,
    path: Column,
    dictionary: Sequence[str],
) -> Column:
    return array(
        *(
            feature.cast("double")
            for feature in extract_features(
                value, before, after, path, dictionary
            ).values()
        )
    )


def _build_alternation_pattern(words: Sequence[str]) -> str:
    return (
        "(?:"
        + "|".join(
            re.escape(word.lower()) for word in sorted(words, key=len, reverse=True)
        )
        + ")"
    )
