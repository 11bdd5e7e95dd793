"""Splitting delimited text with CSV quoting, as column expressions.

A field that starts with a double quote runs to its closing quote; inside it a
doubled quote stands for one quote and the delimiter is ordinary text. Any text
after the closing quote up to the next delimiter is kept as it is. A quote
anywhere else is literal. A line whose quoted field is never closed is malformed.

Splitting is one ``regexp_extract_all`` over the text with a delimiter put in
front, so every match starts with a delimiter and is never empty. Quoted runs
use possessive, unrolled loops, which keeps Java's regex engine from recursing
per character on long fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _patterns(delimiter: str) -> tuple[str, str]:
    d = {"\t": r"\t", ",": ","}[delimiter]
    quoted = rf'"[^"]*+(?:""[^"]*+)*+"[^{d}]*+'
    plain = rf'[^"{d}][^{d}]*+'
    field = rf"(?:{quoted}|{plain})?"
    return field, d


def split_fields(text: Column, delimiter: str) -> Column:
    """The raw fields of a well-quoted text, quotes still on, as array<string>."""
    field, d = _patterns(delimiter)
    return F.regexp_extract_all(
        F.concat(F.lit(delimiter), text), F.lit(rf"(?s){d}({field})"), F.lit(1)
    )


def quotes_closed(text: Column, delimiter: str) -> Column:
    """Whether every quoted field of a text ends in it: then its fields leave nothing over."""
    field, d = _patterns(delimiter)
    return F.regexp_replace(F.concat(F.lit(delimiter), text), rf"(?s){d}{field}", "") == ""


_QUOTED_PARTS_RE = r'(?s)^"([^"]*+(?:""[^"]*+)*+)"(.*)$'


def unquote(field: Column) -> Column:
    """Remove the outer quotes of a quoted field and undouble the quotes inside it."""
    body = F.regexp_extract(field, _QUOTED_PARTS_RE, 1)
    rest = F.regexp_extract(field, _QUOTED_PARTS_RE, 2)
    return F.when(field.startswith('"'), F.concat(F.replace(body, F.lit('""'), F.lit('"')), rest)).otherwise(
        field
    )
