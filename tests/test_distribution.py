"""The running sum over ranges of the sort order equals a plain window, however many rows are equal."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.operators import distribution


def _frame(spark, n=3000, groups=3):
    """Made-up rows, half of them with one value, so that several ranges hold it."""
    rng = random.Random(11)
    rows = [
        (f"K{i:05d}", f"G{rng.randrange(groups)}" if i % 17 else None, Decimal(rng.randrange(0, 400)) / 4 if i % 2 else Decimal(50))
        for i in range(n)
    ]
    return spark.createDataFrame([*rows, ("K99999", "G0", None)], "key string, grp string, value decimal(18,2)")


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("by", [(), ("grp",)])
@pytest.mark.parametrize("inclusive", [True, False])
def test_running_sum_matches_window(spark, descending, by, inclusive):
    df = _frame(spark)
    order = [F.desc("value") if descending else F.asc("value"), F.asc("key")]
    frame = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    want = df.select("key", F.coalesce(F.sum("value").over(frame), F.lit(0)).alias("sum"))
    got = distribution.running_sum(df.repartition(5), "value", order, by, inclusive, "sum")
    assert got.columns == [*df.columns, "sum"]
    assert {(r.key, r["sum"]) for r in got.collect()} == {(r.key, r["sum"]) for r in want.collect()}


def test_equal_values_lie_in_several_ranges(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranges = distribution.in_ranges(_frame(spark), ["value", "key"]).where("value = 50")
        assert ranges.select(distribution.RANGE).distinct().count() > 2
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_no_rows_have_no_sum(spark):
    assert distribution.running_sum(_frame(spark).where("false"), "value", ["key"]).count() == 0
