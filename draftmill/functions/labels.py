"""Helpers for parsing player names and teams from source labels."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    contains,
    get,
    greatest,
    length,
    lit,
    regexp_replace,
    split,
    substring,
    substring_index,
    when,
)

ROSTER_ENTRY_PREFIX = "Player("
ROSTER_ENTRY_SUFFIX = ")"


def extract_bracket_label_player(label: Column | str) -> Column:
    """`Ana Bo` from `Ana Bo (QKF - PG,SG) DTD`; the whole label if it has no bracket."""
    return substring_index(label, " (", 1)


def extract_bracket_label_team(label: Column | str) -> Column:
    """`QKF` from `Ana Bo (QKF - PG,SG) DTD`.

    Null without a bracket. A label without positions keeps its closing bracket, which the width
    checks then report.
    """
    return substring_index(get(split(label, r"\(", 3), 1), " -", 1)


def strip_last_word(label: Column | str) -> Column:
    """Extract `Bo Reed Jr.` from `Bo Reed Jr. QKF`. Single-word labels are returned unchanged."""
    return regexp_replace(label, r" [^ ]*+\z", "")


def extract_last_word(label: Column | str) -> Column:
    """Extract `QKF` from `Bo Reed Jr. QKF`. Returns null for single-word labels."""
    return when(contains(label, lit(" ")), substring_index(label, " ", -1))


def unwrap_roster_entry(entry: Column | str) -> Column:
    """Extract `Ana Bo` from `Player(Ana Bo)`. The wrapper is stripped by length, so shorter entries become empty."""
    wrapper_length = len(ROSTER_ENTRY_PREFIX) + len(ROSTER_ENTRY_SUFFIX)
    return substring(
        entry,
        len(ROSTER_ENTRY_PREFIX) + 1,
        greatest(length(entry) - wrapper_length, lit(0)),
    )
