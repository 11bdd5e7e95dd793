"""Publication years: mentions in free-text dates, spans, floors and export dates.

A date text is scanned left to right for four-digit years. At each position the
first kind that fits wins: circa ('c', 'ca', 'ca.' or 'circa', an optional space,
four digits), questioned (four digits and '?') or unqualified (any four digits).
There are no word boundaries, so 'Dec 1863' is circa and '1863-64' gives 1863.

Each kind is one capture group of a single pattern, so three aligned
``regexp_extract_all`` calls yield, per match, which kind it was.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from quire.schema import EXPORT_YEAR_BOUNDS, MIN_YEAR_FLOOR

CIRCA_SPELLINGS = ["circa", "ca.", "ca", "c"]
_YEAR = "([0-9]{4})"
_CIRCA = "|".join(re.escape(spelling) for spelling in CIRCA_SPELLINGS)
YEAR_MENTION_RE = "|".join([f"(?:{_CIRCA}) ?{_YEAR}", rf"{_YEAR}\?", _YEAR])

MENTION_KINDS = ["circa_date", "question_date", "unqualified_date"]


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mention_arrays(date: Column | str) -> dict[str, Column]:
    """Three aligned arrays, one entry per year mention, with '' where the kind did not match."""
    d = _as_col(date)
    return {
        kind: F.regexp_extract_all(d, F.lit(YEAR_MENTION_RE), F.lit(i + 1))
        for i, kind in enumerate(MENTION_KINDS)
    }


def _years(arr: Column) -> Column:
    """The non-empty entries of a mention array, as integers."""
    return F.array_remove(arr, "").cast("array<int>")


def year_summary_columns(circa: Column, question: Column, unqualified: Column) -> dict[str, Column]:
    """First questioned year, first circa year and the lowest and highest unqualified year."""
    return {
        "question_date": F.get(_years(question), 0),
        "circa_date": F.get(_years(circa), 0),
        "min_uq_date": F.array_min(_years(unqualified)),
        "max_uq_date": F.array_max(_years(unqualified)),
    }


def span_from_summary(question: Column, circa: Column, min_uq: Column, max_uq: Column) -> dict[str, Column]:
    """min_date and max_date: least and greatest of the summary years, skipping nulls."""
    return {
        "min_date": F.least(question, circa, min_uq, max_uq),
        "max_date": F.greatest(question, circa, min_uq, max_uq),
    }


def window_reach(tolerance: Column | str) -> Column:
    """Whole years a window reaches either side of its year for a tolerance r.

    A span passes when min - (r + 0.1) < year < max + (r + 0.1); with whole
    years that is an inclusive overlap with reach ceil(r + 0.1) - 1.
    """
    return (F.ceil(_as_col(tolerance) + F.lit(0.1)) - F.lit(1)).cast("int")


def overlaps_window(min_date: Column, max_date: Column, year: Column, reach: Column) -> Column:
    """True when the span min_date..max_date overlaps year - reach .. year + reach."""
    return (min_date <= year + reach) & (max_date >= year - reach)


def floor_min_year(min_date: Column | str, floor: int = MIN_YEAR_FLOOR) -> Column:
    """Raise a year below ``floor`` to ``floor``; null stays null."""
    m = _as_col(min_date)
    return F.when(m < F.lit(floor), F.lit(floor)).otherwise(m)


def year_to_date(year: Column | str, bounds: tuple[int, int] = EXPORT_YEAR_BOUNDS) -> Column:
    """1 January of the year when it lies within ``bounds`` (inclusive), else null."""
    y = _as_col(year)
    lo, hi = bounds
    return F.when(y.between(lo, hi), F.make_date(y, F.lit(1), F.lit(1)))
