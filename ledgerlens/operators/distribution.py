"""Running totals, positions in a sort order, shares of a total and min-max scaling.

A window with an ORDER BY but no PARTITION BY moves every row into one task.
``running_sum`` deals the rows out in ranges of the whole sort order instead, runs
the window within each range, and adds the total of the ranges before it. Rows
that are equal in the first sort column may lie in several ranges, so no value
is too frequent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import safe_ratio
from ledgerlens.session import kept

RANGE = "__range"


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner equi-join on ``keys`` where NULL keys match each other.

    Keeps one copy of each key column. Spark plans ``<=>`` keys as an
    ordinary hash or sort-merge equi-join.
    """
    if not keys:
        raise ValueError("join_on_keys needs at least one key")
    renamed = right.select(
        *[F.col(c).alias(f"__right_{c}") if c in keys else F.col(c) for c in right.columns]
    )
    cond = [F.col(k).eqNullSafe(F.col(f"__right_{k}")) for k in keys]
    return left.join(renamed, cond).drop(*[f"__right_{k}" for k in keys])


def in_ranges(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """The rows with the number of the stretch of the sort order that they lie in; stretches have about equal numbers of rows."""
    return kept(df.repartitionByRange(*order).withColumn(RANGE, F.spark_partition_id()))


def running_sum(
    df: DataFrame, value: Column | str, order: Sequence[Column | str], by: Sequence[str] = (), inclusive: bool = True, out: str = "running"
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows before each row in ``order``.

    With ``inclusive`` the row's own value is included. The sum restarts for
    each ``by`` group; NULLs count as 0. It is exact for integer and decimal
    values. ``df`` is computed at once and kept as a checkpoint, so that every
    later step, and every repeated task, sees the same ranges.
    """
    ranged = in_ranges(df, [*by, *order])
    value = F.coalesce(value if isinstance(value, Column) else F.col(value), F.lit(0))
    upto = Window.currentRow if inclusive else -1
    within = Window.partitionBy(*by, RANGE).orderBy(*order).rowsBetween(Window.unboundedPreceding, upto)
    before = Window.partitionBy(*by).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    # A row for each range, and one more for each group that begins within a range.
    offsets = ranged.groupBy(*by, RANGE).agg(F.sum(value).alias("__total")).select(*by, RANGE, F.coalesce(F.sum("__total").over(before), F.lit(0)).alias("__offset"))
    if not by:
        offsets = F.broadcast(offsets)
    summed = ranged.withColumn(out, F.coalesce(F.sum(value).over(within), F.lit(0)))
    return join_on_keys(summed, offsets, [*by, RANGE]).withColumn(out, F.col(out) + F.col("__offset")).drop("__offset", RANGE)


def minmax_normalize(
    df: DataFrame,
    cols: Sequence[str],
    invert: Sequence[str] = ("recency",),
    by: Sequence[str] = (),
) -> DataFrame:
    """Scale each column to (x - min) / (max - min) across the rows of ``df``.

    Columns in ``invert`` become 1 minus that. A constant column (max = min)
    gives NULL. With ``by``, minimum and maximum are taken within each group.
    """
    out = df
    if not by:
        # One aggregate pass; its single row is broadcast to every row, so
        # no window gathers the rows into one task.
        extremes = df.agg(
            *[F.min(c).alias(f"{c}__min") for c in cols], *[F.max(c).alias(f"{c}__max") for c in cols]
        )
        out = df.crossJoin(F.broadcast(extremes))
    for c in cols:
        if by:
            group = Window.partitionBy(*by)
            lo, hi = F.min(c).over(group), F.max(c).over(group)
        else:
            lo, hi = F.col(f"{c}__min"), F.col(f"{c}__max")
        scaled = safe_ratio(F.col(c) - lo, hi - lo)
        if c in invert:
            scaled = F.lit(1.0) - scaled
        out = out.withColumn(c, scaled)
    if not by:
        out = out.drop(*[f"{c}__{end}" for c in cols for end in ("min", "max")])
    return out
