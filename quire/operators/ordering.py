"""Positions and running totals inside large ordered groups, without one task per group.

Record ids depend on a record's position among all records of its file, and one
dump file may hold a large share of the whole catalogue. A window partitioned by
file alone would pull such a file into a single task. Instead the order column
is cut into fixed-width buckets: rows are numbered inside their (group, bucket),
and each bucket is offset by the row counts (or totals) of the group's earlier
buckets. The per-bucket table has one row per bucket, so its own window is
cheap, and a bucket never holds more than ``2**bucket_bits`` distinct order
values. The result is exact and independent of how the input is split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_BITS = 16


def prefix_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    values: dict[str, Column],
    *,
    inclusive: bool = True,
    bucket_bits: int = DEFAULT_BUCKET_BITS,
) -> DataFrame:
    """Add one column per entry of ``values``: its sum over the group's rows up to this row.

    ``order_cols[0]`` must be an integral column; the others only break ties.
    With ``inclusive=False`` the row's own value is left out.
    """
    group = list(group_cols)
    order = list(order_cols)
    bucket = "_bucket"
    names = list(values)
    staged = df.withColumn(bucket, F.shiftright(F.col(order[0]), bucket_bits)).withColumns(
        {f"_v_{n}": v for n, v in values.items()}
    )
    # Rows without a group or an order have no place.
    staged = staged.dropna(subset=[*group, bucket])
    # One shuffle by (group, bucket): each row gets its running total inside the bucket.
    upto = Window.partitionBy(*group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    windowed = staged.withColumns({f"_w_{n}": F.coalesce(F.sum(f"_v_{n}").over(upto), F.lit(0)) for n in names})
    # One row per bucket, then offsets from the group's earlier buckets over that table. A group's
    # first bucket needs none, so where most groups are small hardly any row is joined.
    totals = staged.groupBy(*group, bucket).agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in names])
    earlier = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group,
        bucket,
        F.row_number().over(Window.partitionBy(*group).orderBy(bucket)).alias("_nth"),
        *[F.coalesce(F.sum(f"_t_{n}").over(earlier), F.lit(0)).alias(f"_o_{n}") for n in names],
    ).where("_nth > 1").drop("_nth")
    joined = windowed.join(offsets, on=[*group, bucket], how="left")
    return joined.withColumns({n: F.coalesce(F.col(f"_o_{n}"), F.lit(0)) + F.col(f"_w_{n}") for n in names}).drop(
        bucket, *[f"_{k}_{n}" for k in "vwo" for n in names]
    )


def prefix_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value: Column,
    out_col: str,
    *,
    inclusive: bool = True,
    bucket_bits: int = DEFAULT_BUCKET_BITS,
) -> DataFrame:
    """Add ``out_col``: the sum of ``value`` over rows of the same group up to this row."""
    return prefix_sums(
        df, group_cols, order_cols, {out_col: value}, inclusive=inclusive, bucket_bits=bucket_bits
    )


def position_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    out_col: str,
    *,
    bucket_bits: int = DEFAULT_BUCKET_BITS,
) -> DataFrame:
    """Add ``out_col``: the 0-based rank of each row in its group by ``order_cols``."""
    return prefix_sum(
        df, group_cols, order_cols, F.lit(1).cast("long"), out_col,
        inclusive=False, bucket_bits=bucket_bits,
    )
