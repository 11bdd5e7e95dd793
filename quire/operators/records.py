"""Catalogue record shaping: untagging, ids, the compiled catalogue and export format."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions import titles, years
from quire.operators.ordering import position_within
from quire.schema import (
    CATALOGUE_FIELDS,
    CATALOGUE_KEYS,
    COMPILED_FIELDS,
    DEFAULT_LIBRARY,
    EXPORT_YEAR_BOUNDS,
    UNDATED_WINDOW,
)


class DuplicateIdError(ValueError):
    """Raised when ids that must be unique occur more than once.

    ``repeated`` is the table of all these ids and how often each occurs.
    """

    def __init__(self, message: str, repeated: DataFrame):
        super().__init__(message)
        self.repeated = repeated


def untag_value(field: Column) -> Column:
    """The text after a field's first colon; '' when it has no colon; null stays null.

    ``instr`` is 0 without a colon, so the substring starts past the end and is ''.
    """
    start = F.when(F.instr(field, ":") > 0, F.instr(field, ":") + F.lit(1)).otherwise(F.length(field) + F.lit(1))
    return F.substring(field, start, F.lit(2**31 - 1))


def field_key(field: Column) -> Column:
    """The key of a tagged field: its text before the first colon, leading spaces removed."""
    return F.when(field.contains(":"), F.ltrim(F.substring_index(field, ":", 1))).otherwise(F.lit(""))


def untag_fields(records: DataFrame, fields: Sequence[str] = CATALOGUE_FIELDS) -> DataFrame:
    """Replace every tagged field by its value. Keys are not checked; position names the column."""
    return records.withColumns({f: untag_value(F.col(f)) for f in fields})


def id_prefix(file_name: Column | str) -> Column:
    """Id prefix of a dump file.

    The two characters before a final '.txt' when both are ASCII digits
    ('catalogue_07.txt' gives '07', so 'catalogue_107.txt' also gives '07');
    otherwise the file name without its last extension.
    """
    name = F.col(file_name) if isinstance(file_name, str) else file_name
    digits = F.regexp_extract(name, r"([0-9]{2})\.txt$", 1)
    stem = F.regexp_replace(name, r"(?<=.)\.[^.]*$", "")
    return F.when(digits != "", digits).otherwise(stem)


def catalogue_row_ids(records: DataFrame, keep_position: bool = False) -> DataFrame:
    """Add ``id`` = prefix ':' position, position being the record's 0-based rank in its file.

    Only records take positions, so empty and malformed lines are skipped. Ties on
    line_no (repeated copies of a line) are broken by the line's fields so the
    numbering is deterministic across retries.
    """
    ranked = position_within(records, ["file_name"], ["line_no", *CATALOGUE_FIELDS[:1]], "position")
    out = ranked.withColumn(
        "id", F.concat(id_prefix("file_name"), F.lit(":"), F.col("position").cast("string"))
    )
    return out if keep_position else out.drop("position")


def union_catalogue_parts(parts: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL of separately read and identified parts, keeping every record, id and repeat.

    Parts must hold the same columns; order of columns may differ.
    """
    if not parts:
        raise ValueError("no catalogue parts to combine")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def span_columns(date_col: str = "date") -> dict[str, Column]:
    """min_date and max_date of a free-text date (both null when undated)."""
    arrays = years.mention_arrays(date_col)
    summary = years.year_summary_columns(
        arrays["circa_date"], arrays["question_date"], arrays["unqualified_date"]
    )
    return years.span_from_summary(
        summary["question_date"], summary["circa_date"], summary["min_uq_date"], summary["max_uq_date"]
    )


def year_span(records: DataFrame, date_col: str = "date") -> DataFrame:
    """Add min_date and max_date from the free-text date (both null when undated)."""
    return records.withColumns(span_columns(date_col))


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns`` so that each is computed once for a row, however often it is used later.

    They come out of a generator. Filters on plain derived columns move below them, and the
    patterns that a column is made of are then copied into every one of these filters.
    """
    return df.select("*", F.inline(F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))))


def compile_catalogue(untagged: DataFrame) -> DataFrame:
    """The compiled catalogue: file_name, line_no, id, clean_title, fields with the year span.

    The title key and year span are computed before the records are numbered, so
    they cross the numbering shuffle as plain columns and later filters on them
    do not evaluate the regexes again.
    """
    return number_records(year_span(untagged).withColumn("clean_title", titles.clean_title("title")))


def number_records(keyed: DataFrame) -> DataFrame:
    """The compiled catalogue from records that have their title key and year span."""
    return catalogue_row_ids(keyed).select(
        "file_name",
        "line_no",
        "id",
        *COMPILED_FIELDS,
    )


def duplicate_ids(df: DataFrame, scope_cols: Sequence[str] = (), id_col: str = "id") -> DataFrame:
    """Ids occurring on two or more rows within each scope: scope columns, id, occurrences."""
    return (
        df.groupBy(*scope_cols, id_col)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def format_library_export(
    slice_df: DataFrame,
    window: str,
    *,
    library: str = DEFAULT_LIBRARY,
    drop: Sequence[str] = (),
    dated: bool | None = None,
    check_ids: bool = True,
    bounds: tuple[int, int] = EXPORT_YEAR_BOUNDS,
) -> DataFrame:
    """Format one window's slice for the matching database.

    Column names are lower-cased and ``drop`` columns removed (an unknown name
    fails). ``id`` gets the library code as prefix, ``source_library`` and
    ``register`` are added, and for a dated window the years become 1 January
    dates within ``bounds``; the undated window gets null dates. Repeated ids
    fail the call; the error holds the table of them.
    """
    lowered = slice_df.toDF(*[c.lower() for c in slice_df.columns])
    unknown = [c for c in drop if c.lower() not in lowered.columns]
    if unknown:
        raise KeyError(f"columns to drop not found: {unknown}")
    out = lowered.drop(*[c.lower() for c in drop])
    if check_ids:
        raise_on_duplicate_ids(out, f"window {window}")
    if dated is None:
        dated = window != UNDATED_WINDOW
    date_cols = {}
    for c in ("min_date", "max_date"):
        if c in out.columns:
            date_cols[c] = years.year_to_date(c, bounds) if dated else F.lit(None).cast("date")
    return out.withColumns(
        {
            "id": F.concat(F.lit(f"{library}:"), F.col("id")),
            **date_cols,
            "source_library": F.lit(library),
            "register": F.lit(window),
        }
    )


def raise_on_duplicate_ids(df: DataFrame, what: str) -> None:
    """Fail when ``df`` holds an id twice; the message tells how many do and names the first."""
    repeated = duplicate_ids(df)
    number, first = repeated.agg(F.count("*"), F.min("id")).first()
    if number:
        raise DuplicateIdError(f"{number} duplicate ids in {what}, the first of them {first}", repeated)


def key_mismatches(tagged: DataFrame) -> DataFrame:
    """Fields whose key differs from the one their position expects: field, expected, found."""
    entries = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("field"),
                F.lit(key).alias("expected"),
                field_key(F.col(name)).alias("found"),
                F.col(name).isNotNull().alias("present"),
            )
            for i, (name, key) in enumerate(zip(CATALOGUE_FIELDS, CATALOGUE_KEYS))
        ]
    )
    exploded = tagged.select("file_name", "line_no", F.inline(entries))
    return exploded.where(F.col("present") & (F.col("found") != F.col("expected"))).select(
        "file_name", "line_no", "field", "expected", "found"
    )
