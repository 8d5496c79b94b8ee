"""Player name tokenization, transliteration and normalization."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    replace,
    substring_index,
    translate,
    trim,
    when,
)

# Latin letters that Unicode does not decompose into a base letter and combining marks.
ASCII_TRANSLITERATIONS = {
    "ø": "o",
    "Ø": "O",
    "đ": "d",
    "Đ": "D",
    "ð": "d",
    "Ð": "D",
    "ł": "l",
    "Ł": "L",
    "ı": "i",
    "ß": "ss",
    "ẞ": "SS",
    "æ": "ae",
    "Æ": "AE",
    "œ": "oe",
    "Œ": "OE",
    "þ": "th",
    "Þ": "Th",
}

GENERATION_SUFFIXES = ("jr", "sr", "ii", "iii", "iv")


def _first_tokens(name: Column | str, count: int) -> Column:
    # Unlike `split_part`, this avoids compiling a regex for every row.
    return substring_index(concat(name, lit(" " * count)), " ", count)


def get_name_token(name: Column | str, position: int) -> Column:
    """Split the name on each space and return the token at 1-based `position`, or an empty string if missing."""
    return substring_index(_first_tokens(name, position), " ", -1)


def match_key(name: Column | str) -> Column:
    """Return the first two tokens as a cross-source join key, so that suffixes such as `Jr.` are ignored."""
    return _first_tokens(name, 2)


@cache
def _build_base_letter_map() -> dict[str, str]:
    """Map each precomposed Latin letter to its base letter without diacritics."""
    base_letters = {
        letter: unicodedata.normalize("NFD", letter)[0]
        for letter in map(chr, range(0xC0, 0x2200))
    }
    return {
        letter: base
        for letter, base in base_letters.items()
        if base != letter and unicodedata.name(base, "").startswith("LATIN")
    }


def ascii_fold(name: Column) -> Column:
    """Transliterate Latin letters to ASCII, preserving case, punctuation and other scripts."""
    base_letters = _build_base_letter_map()
    folded = regexp_replace(name, r"(?<=\p{IsLatin})\p{M}+", "")
    folded = translate(folded, "".join(base_letters), "".join(base_letters.values()))
    for letter, replacement in ASCII_TRANSLITERATIONS.items():
        folded = replace(folded, lit(letter), lit(replacement))
    return when(octet_length(name) == length(name), name).otherwise(folded)


def normal_name(name: Column) -> Column:
    """Normalize the accents, case, punctuation, spacing and generational suffix that vary between sources."""
    cleaned = translate(lower(ascii_fold(name)), ".'", "")
    trimmed = trim(regexp_replace(cleaned, " +", " "))
    return regexp_replace(trimmed, rf" (?:{'|'.join(GENERATION_SUFFIXES)})\z", "")
