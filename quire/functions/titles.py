"""Title keys: the comparable form of a title shared by catalogue and register.

All three expressions are chains of JVM regex replacements, so they stay inside
whole-stage code generation. Java regex differs from the Unicode-aware defaults
used when the rules were first written, so word edges, digits and whitespace are
spelled out as Unicode properties below.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bracketed format tags removed from lower-cased titles.
FORMAT_TAGS = ["[microform]", "[illustrated]", "[a novel]", "[plates]"]
# Whole words for volumes, numbers and editions removed from titles.
VOLUME_WORDS = ["n", "nos", "ed", "vol", "vols", "volume", "volumes"]

_WORD_CHAR = r"[\p{L}\p{N}_]"
# Unicode white space plus the information separators U+001C..U+001F.
_SPACE = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"

_TAGS_RE = "|".join(re.escape(tag) for tag in FORMAT_TAGS)
_VOLUME_WORDS_RE = rf"(?<!{_WORD_CHAR})(?:{'|'.join(VOLUME_WORDS)})(?!{_WORD_CHAR})"
# One to four decimal digits, optionally a hyphen (spaces around it) and another run.
_NUMBERS_RE = r"\p{Nd}{1,4}(?: *- *\p{Nd}{1,4})?"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_title_metadata(title: Column | str) -> Column:
    """Lower-case a title and delete format tags, volume words and numbers.

    Steps run in order, each on the result of the one before: tags, whole volume
    and edition words, digit runs with optional ranges, then runs of two or more
    white-space characters become one space and both ends are stripped. Null in,
    null out.
    """
    t = F.lower(_as_col(title))
    t = F.regexp_replace(t, _TAGS_RE, "")
    t = F.regexp_replace(t, _VOLUME_WORDS_RE, "")
    t = F.regexp_replace(t, _NUMBERS_RE, "")
    t = F.regexp_replace(t, rf"{_SPACE}{{2,}}", " ")
    return F.regexp_replace(t, rf"^{_SPACE}+|{_SPACE}+$", "")


def normalize_title(title: Column | str) -> Column:
    """Reduce a title to lower-case ASCII words separated by single spaces.

    '&amp;' and '&' become 'and' with no spaces added, ASCII apostrophes and
    backticks vanish, and every other character that is not an ASCII letter or
    digit separates words. Null in, null out.
    """
    t = F.regexp_replace(_as_col(title), "&amp;|&", "and")
    t = F.regexp_replace(t, "['`]", "")
    t = F.regexp_replace(t, "[^a-zA-Z0-9]+", " ")
    return F.lower(F.trim(t))


def clean_title(title: Column | str) -> Column:
    """The title key: metadata stripping followed by normalisation."""
    return normalize_title(strip_title_metadata(title))
