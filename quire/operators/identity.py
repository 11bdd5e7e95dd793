"""Record positions that stay when a dump file is delivered again.

Records of a new delivery are matched one to one with those of the delivery before it, by equal
lines. A matched record keeps its position; all others get the next ones that the file never used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.operators.ordering import position_within
from quire.operators.windows import broadcast_if_small

# What tells the records of one delivery apart: equal lines are numbered in their order.
RECORD = ["file_name", "line_digest", "copy"]


def line_digest(line: str) -> Column:
    """What a line is known by: half of its SHA-256, as 16 bytes."""
    return short_digest(F.sha2(line, 256))


def short_digest(digest: Column | str) -> Column:
    """The line digest from a whole SHA-256 in hexadecimal digits."""
    return F.unhex(F.substring(digest, 1, 32))


def number_copies(records: DataFrame) -> DataFrame:
    """Replace ``line`` by ``line_digest`` and ``copy``, the record's place among equal lines of its delivery."""
    keyed = records.withColumn("line_digest", line_digest("line")).drop("line")
    return position_within(keyed, ["file_name", "delivery", "line_digest"], ["line_no"], "copy")


def carry_positions(records: DataFrame, previous: DataFrame, highest: DataFrame) -> DataFrame:
    """Add ``position`` to the records of at most one delivery of each file.

    ``previous`` holds the positions of each file's delivery before, ``highest`` the highest
    position that each file has ever used. Files without either start at 0.
    """
    matched = records.join(previous.select(*RECORD, "position"), RECORD, "left")
    new = position_within(
        matched.where("position is null").drop("position"), ["file_name"], ["line_no", "line_digest", "copy"], "_rank"
    )
    start = F.coalesce(F.col("highest") + 1, F.lit(0))
    numbered = new.join(broadcast_if_small(highest), "file_name", "left").withColumn("position", start + F.col("_rank"))
    return matched.where("position is not null").unionByName(numbered.select(matched.columns))
