"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from draftmill.functions.literals import create_local_dataframe

CORPUS_TABLES = ("documents", "labels", "benchmark", "embeddings")

# Column names that the operators use internally and that may also appear in a caller's DataFrame.
CONFLICTING_COLUMN_NAMES = """
    id row key row_key size count node a b label position line lines epoch weight target draw words bucket
    _link _turn _doomed _lines _result _findings _slice _source _shift odd.name
""".split()

SYLLABLES = {
    "north": ["sk", "jor", "vik", "dal", "fj", "ørn", "sto", "gr"],
    "south": ["la", "mi", "no", "ção", "ra", "es", "qu", "ita"],
    "east": ["ша", "ко", "ни", "вет", "да", "ло", "ри", "му"],
    "west": ["th", "ing", "wh", "ou", "ed", "sh", "ea", "ly"],
}


def generate_words(rng: random.Random, count: int, language: str = "west") -> list[str]:
    """Generate `count` random words from the language's syllables."""
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def replace_random_words(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of `words` with `num_edits` randomly chosen words replaced by unique tokens."""
    edit_indices = set(rng.sample(range(len(words)), num_edits))
    return [
        f"x{rng.getrandbits(40)}" if index in edit_indices else word
        for index, word in enumerate(words)
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return create_local_dataframe(spark, rows, schema).repartition(3)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns whose names may collide with internal ones, all set to the sentinel value `mine`."""
    return df.select(
        "*",
        *(
            lit("mine").alias(name)
            for name in [*CONFLICTING_COLUMN_NAMES, *extra_columns]
        ),
    )


def assert_conflicting_columns_preserved(
    result: DataFrame, *overwritten_columns: str
) -> None:
    table = result.toArrow()
    assert table.num_rows > 0 and len(set(table.column_names)) == table.num_columns
    for name in set(CONFLICTING_COLUMN_NAMES) - set(overwritten_columns):
        assert set(table[name].to_pylist()) == {"mine"}, name
