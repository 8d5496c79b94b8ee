"""Labelling functions: cheap, noisy rules that vote on whether a text is toxic, or abstain."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from draftmill.llm.terms import TermCounts

# A lexicon votes only if its hit rate exceeds one per this many words, since long texts have incidental matches.
_WORDS_PER_HIT = 500


@dataclass(frozen=True)
class Lexicon:
    """A voter that matches terms: lower-case words, or stems of four to seven letters followed by `*`."""

    name: str
    terms: Sequence[str]
    says_toxic: bool = True


@dataclass(frozen=True)
class Pattern:
    """A voter that matches a regular expression (RE2 syntax) anywhere in the text."""

    name: str
    expression: str
    says_toxic: bool = True


Voter = Lexicon | Pattern

# Common English indicators of toxic and non-toxic text. Lexicons for other languages are mined from examples.
STANDARD_VOTERS: tuple[Voter, ...] = (
    Lexicon(
        "slights",
        [
            "cretin*",
            "dimwit*",
            "dumb",
            "fool",
            "fools",
            "idiot*",
            "imbecil*",
            "moron*",
            "stupid*",
        ],
    ),
    Lexicon(
        "names",
        [
            "bastard*",
            "clown*",
            "coward*",
            "creep",
            "freak",
            "jerk",
            "liar",
            "loser*",
            "lowlife*",
        ],
    ),
    Lexicon(
        "contempt",
        [
            "despica*",
            "disgust*",
            "pathetic",
            "repulsive",
            "ugly",
            "useless",
            "vile",
            "worthless",
        ],
    ),
    Lexicon(
        "dehumanising",
        ["filth*", "garbage", "parasit*", "scum*", "subhuman", "trash", "vermin"],
    ),
    Lexicon(
        "profanity",
        ["asshole*", "bitch*", "bullshit", "crap", "damn", "fuck*", "shit*"],
    ),
    Lexicon(
        "courtesy",
        ["appreci*", "grateful", "kindly", "please", "regards", "thank*", "welcome"],
        says_toxic=False,
    ),
    Pattern(
        "personal attack",
        r"(?i)\byou(?:'re| are) (?:such an?|nothing but|a (?:complete|total)|the worst)\b",
    ),
    Pattern(
        "hostile command",
        r"(?i)\b(?:shut up|get lost|drop dead|go to hell|nobody (?:likes|wants) you)\b",
    ),
    Pattern(
        "threat", r"(?i)\b(?:will|'ll|gonna|going to) (?:beat|destroy|hurt|kill) you\b"
    ),
    Pattern("masked word", r"\b[A-Za-z][*#]{2,4}[A-Za-z]{1,4}\b"),
    Pattern(
        "legal notice",
        r"(?i)\b(?:all rights reserved|licensed under|privacy policy)\b",
        says_toxic=False,
    ),
)


def cast_votes(voters: Sequence[Voter], texts: pa.Array) -> np.ndarray:
    """Return a boolean matrix of shape (texts, voters): True for a vote, False for an abstention."""
    terms = sorted(
        {term for voter in voters if isinstance(voter, Lexicon) for term in voter.terms}
    )
    counts = TermCounts.of(texts, terms)
    votes = np.zeros((len(texts), len(voters)), bool)
    for index, voter in enumerate(voters):
        if isinstance(voter, Pattern):
            votes[:, index] = pc.match_substring_regex(
                texts, voter.expression
            ).to_numpy(zero_copy_only=False)
        else:
            in_lexicon = np.isin(terms, list(voter.terms))[counts.term]
            hits = np.bincount(
                counts.text[in_lexicon], counts.count[in_lexicon], len(texts)
            )
            votes[:, index] = hits * _WORDS_PER_HIT > counts.words_per_text
    return votes
