"""Reproducible stand-in sales of any size, generated on the executors.

Every random value is a hashed draw keyed by (seed, stream, row number), so
the same seed gives the same rows whatever the partitioning, and rows are
generated in parallel from ``spark.range`` with no data on the driver.

Weighted choice of products is a range lookup: each product owns the integer
interval [lo, hi) of its cumulative weight, and a draw t in [0, total) picks
the interval holding it. The intervals are found with an equi-join on a
coarse grid cell followed by the exact range test, never a nested loop.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import hashed_uniform_bits, instant
from ledgerlens.functions.expressions import UNIFORM_BITS
from ledgerlens.operators.distribution import running_sum
from ledgerlens.operators.products import line_measures
from ledgerlens.schemas import SALES_CSV_COLUMNS, TRANSACTIONS
from ledgerlens.session import kept

# Weights are whole units, so cumulative sums are exact. The largest has this many, the smallest at least one.
WEIGHT_UNITS = 1_000_000_000


def _int_div(numerator: Column, denominator: Column) -> Column:
    """floor(numerator / denominator) for non-negative integers, exactly.

    The remainder is removed first, so the decimal division is exact.
    """
    num = numerator.cast("decimal(38,0)")
    den = denominator.cast("decimal(38,0)")
    return ((num - F.pmod(num, den)) / den).cast("long")


def _uniform_index(seed: int, stream: str, key: Column, size: int | Column) -> Column:
    """A uniform integer in [0, size) from a 52-bit hashed draw: floor(bits * size / 2**52)."""
    size_col = size if isinstance(size, Column) else F.lit(size)
    bits = hashed_uniform_bits(seed, stream, key).cast("decimal(38,0)")
    return _int_div(bits * size_col.cast("decimal(38,0)"), F.lit(2**UNIFORM_BITS))


def weight_intervals(
    catalog: DataFrame,
    weight: str = "market_weight",
    key: str = "product_id",
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Per item with positive weight: integer interval [lo, hi) of its cumulative weight.

    Items are laid out in a fixed order (a hash of the key, then the key),
    which spreads the running sum evenly over tasks. Weight 0, NULL or NaN
    items get no interval and are never drawn. ``carry`` columns ride along.
    """
    w = F.col(weight).cast("double")
    drawn = w.isNotNull() & ~F.isnan(w) & (w > 0)
    largest = catalog.agg(F.max(F.when(drawn, w))).first()[0] or 1.0
    units = F.when(drawn, F.greatest(F.round(w / F.lit(largest) * F.lit(float(WEIGHT_UNITS))).cast("long"), F.lit(1))).otherwise(F.lit(0))
    items = (
        catalog.select(key, *carry, units.alias("w"))
        .where(F.col("w") > 0)
        .withColumn("__order", F.xxhash64(key))
    )
    ranked = running_sum(items, "w", ["__order", key], out="hi")
    return ranked.select(key, *carry, (F.col("hi") - F.col("w")).alias("lo"), "hi")


def draw_weighted(
    rows: DataFrame,
    id_col: str,
    items: DataFrame,
    seed: int = 42,
    stream: str = "product",
    key: str = "product_id",
    weight: str = "market_weight",
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Add to each row an item drawn with chance weight / total weight.

    The draw depends only on (seed, stream, the row's ``id_col``). The
    chosen item's ``key`` and ``carry`` columns are added. One equi-join on
    a grid cell: each cell covers total / items units of weight, so a draw
    meets the one or two intervals overlapping its cell.
    """
    intervals = kept(weight_intervals(items, weight, key, carry))
    cells = intervals.count()
    total = intervals.select(F.max("hi")).first()[0]
    if not total:
        raise ValueError("no item has a positive weight")

    def cell(t: Column) -> Column:
        return _int_div(t.cast("decimal(38,0)") * F.lit(cells), F.lit(total))

    grid = intervals.withColumn(
        "__cell", F.explode(F.sequence(cell(F.col("lo")), cell(F.col("hi") - 1)))
    )
    drawn = rows.withColumn("__t", _uniform_index(seed, stream, F.col(id_col), total)).withColumn(
        "__cell", cell(F.col("__t"))
    )
    matched = drawn.join(grid, "__cell").where((F.col("__t") >= F.col("lo")) & (F.col("__t") < F.col("hi")))
    return matched.drop("__cell", "__t", "lo", "hi")


def weighted_draws(
    spark: SparkSession,
    items: DataFrame,
    n: int,
    seed: int = 42,
    stream: str = "product",
    key: str = "product_id",
    weight: str = "market_weight",
) -> DataFrame:
    """n draws with replacement, each item chosen with chance weight / total weight.

    Returns ``draw_no`` (0..n-1) and the chosen ``key``.
    """
    rows = spark.range(n).select(F.col("id").alias("draw_no"))
    return draw_weighted(rows, "draw_no", items, seed, stream, key, weight).select("draw_no", key)


def generate_transactions(
    spark: SparkSession,
    catalog: DataFrame,
    n: int = 10_000,
    n_customers: int = 1_000,
    end: datetime | str = "2025-01-01 00:00:00",
    days: int = 730,
    seed: int = 42,
) -> DataFrame:
    """n stand-in sale lines drawn from ``catalog``.

    Line i gets ID 'TRX_' + i (at least five digits), a uniform customer
    'CUST_' + index (at least four digits), a uniform whole day in
    [end - days, end], a product drawn by market weight and a uniform
    quantity 1..9. Price, cost and category come from the catalog; totals
    are quantity x price and cost, margin their difference.
    """
    lines = spark.range(n).select(
        F.col("id").alias("draw_no"),
        F.format_string("TRX_%05d", F.col("id")).alias("transaction_id"),
        F.format_string("CUST_%04d", _uniform_index(seed, "customer", F.col("id"), n_customers)).alias("customer_id"),
        (
            instant(end)
            - F.make_dt_interval(F.lit(days))
            + F.make_dt_interval(_uniform_index(seed, "day", F.col("id"), days + 1).cast("int"))
        ).alias("transaction_date"),
        (F.lit(1) + _uniform_index(seed, "quantity", F.col("id"), 9)).cast("long").alias("quantity"),
    )
    sales = draw_weighted(lines, "draw_no", catalog, seed, "product", carry=("unit_price", "unit_cost", "category"))
    return line_measures(sales).select(
        *[F.col(c).cast(TRANSACTIONS[c].dataType).alias(c) for c in SALES_CSV_COLUMNS]
    )
