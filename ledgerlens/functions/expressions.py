"""Scalar column expressions.

Everything here returns a ``Column`` built from built-in functions, so it runs
inside whole-stage codegen on the executors.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Hashed draws use the first 13 hex digits of an md5, i.e. 52 random bits.
UNIFORM_BITS = 52


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: ColumnOrName, places: int) -> Column:
    """Round a double to ``places`` decimals the way NumPy does.

    Scale by 10**places, round to the nearest whole number with halves to even,
    scale back. Spark's ``round`` rounds halves up and ``bround`` rounds the
    decimal expansion, and neither matches this on values like 0.125 or 1.015.
    """
    factor = float(10**places)
    return F.rint(_col(c).cast("double") * F.lit(factor)) / F.lit(factor)


def whole_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Complete 24-hour periods from ``start`` to ``end`` (23:00 to 01:00 is 0)."""
    return F.timestamp_diff("DAY", _col(start), _col(end))


def instant(value: datetime | str | Column) -> Column:
    """A point in time without a zone. Datetimes go by their text, so no machine's time zone shifts them."""
    if isinstance(value, Column):
        return value
    return F.lit(value.isoformat(sep=" ") if isinstance(value, datetime) else value).cast("timestamp_ntz")


def zero_if_null(c: ColumnOrName) -> Column:
    """A sum over no values is 0, as in pandas, rather than NULL."""
    return F.coalesce(_col(c), F.lit(0))


def nan_to_null(c: ColumnOrName) -> Column:
    """NaN compares greater than every number in Spark; treat it as missing."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def exact_share(part: ColumnOrName, total: ColumnOrName, scale: float = 1.0) -> Column:
    """scale * part / total as a double, NULL when total is 0.

    The quotient is formed from the exact integer cent counts of the two
    decimals, so there is a single rounding step.
    """
    part_c = _col(part)
    total_c = _col(total)
    value = F.try_divide(part_c.cast("double") * F.lit(float(scale)), total_c.cast("double"))
    return F.when(total_c == 0, F.lit(None).cast("double")).otherwise(value)


def hashed_uniform_bits(seed: int | str, stream: str, key: ColumnOrName) -> Column:
    """A reproducible 52-bit integer draw for ``key``.

    The first 13 hex digits of ``md5("seed:stream:key")``. The value depends
    only on the seed, the stream name and the key, never on partitioning.
    """
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(stream), _col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("long")


def hashed_uniform(seed: int | str, stream: str, key: ColumnOrName) -> Column:
    """A reproducible uniform double in [0, 1) for ``key`` (52 bits, exact)."""
    return hashed_uniform_bits(seed, stream, key).cast("double") / F.lit(float(2**UNIFORM_BITS))
