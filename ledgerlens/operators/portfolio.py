"""Product portfolio analyses: Pareto (ABC) classes and growth-share (BCG) quadrants.

Thresholds are compared exactly on the decimal sums, by cross-multiplying:
``100 x running <= 80 x total`` rather than a floating-point percentage, so a
product sitting exactly on a threshold lands in the documented class. The
percentages that are returned are doubles, for display.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import exact_share, instant, nan_to_null, round_half_even
from ledgerlens.operators.distribution import join_on_keys, running_sum
from ledgerlens.schemas import MONEY_SUM, MONEY_TOTAL
from ledgerlens.session import kept

# Growth-share quadrant labels: star, cash cow, question mark, dog.
STAR, CASH_COW, QUESTION_MARK, DOG = "Estrella", "Vaca", "Interrogante", "Perro"

# A revenue band that holds too much is split into so many.
BAND_PARTS = 64


def _sum0(c: Column | str, dtype) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(dtype)


def product_period_metrics(
    tx: DataFrame,
    period_days: int = 365,
    as_of: datetime | str | None = None,
) -> DataFrame:
    """Per product, in one aggregation: revenue, margin, units, and revenue in
    the current and prior ``period_days`` windows before the analysis date.

    current covers (D - p, D] and prior (D - 2p, D - p], a day being 24 hours.
    D is the latest sale over all rows unless ``as_of`` is given.
    """
    if as_of is None:
        d = tx.select(F.max("transaction_date")).scalar()
    else:
        d = instant(as_of)
    one = F.make_dt_interval(F.lit(period_days))
    two = F.make_dt_interval(F.lit(2 * period_days))
    ts = F.col("transaction_date")
    in_current = (ts > d - one) & (ts <= d)
    in_prior = (ts > d - two) & (ts <= d - one)
    return tx.groupBy("product_id").agg(
        _sum0("total_amount", MONEY_SUM).alias("total_amount"),
        _sum0("margin", MONEY_SUM).alias("margin"),
        _sum0("quantity", "bigint").alias("quantity"),
        F.count(F.lit(1)).alias("num_sales"),
        _sum0(F.when(in_current, F.col("total_amount")), MONEY_SUM).alias("current_revenue"),
        _sum0(F.when(in_prior, F.col("total_amount")), MONEY_SUM).alias("prior_revenue"),
    )


def growth_rate(current: Column | str = "current_revenue", prior: Column | str = "prior_revenue") -> Column:
    """100 x (current - prior) / prior as a double; NULL unless prior > 0."""
    cur = F.col(current) if isinstance(current, str) else current
    pri = F.col(prior) if isinstance(prior, str) else prior
    rate = (cur - pri).cast("double") * F.lit(100.0) / pri.cast("double")
    return F.when(pri > 0, rate).otherwise(F.lit(None).cast("double"))


def measured_growth_at_least(pct: int | float | Decimal, current: str = "current_revenue", prior: str = "prior_revenue") -> Column:
    """Exact test of growth >= pct percent: prior > 0 and 100 (c - p) >= pct p."""
    cur, pri = F.col(current), F.col(prior)
    return (pri > 0) & ((cur - pri) * F.lit(100) >= pri * F.lit(Decimal(str(pct))))


def measured_growth_below(pct: int | float | Decimal, current: str = "current_revenue", prior: str = "prior_revenue") -> Column:
    """Exact test of growth < pct percent: prior > 0 and 100 (c - p) < pct p."""
    cur, pri = F.col(current), F.col(prior)
    return (pri > 0) & ((cur - pri) * F.lit(100) < pri * F.lit(Decimal(str(pct))))


def product_growth(tx: DataFrame, period_days: int = 365, as_of: datetime | str | None = None) -> DataFrame:
    """Per product revenue in the last two periods and the growth between them."""
    return product_period_metrics(tx, period_days, as_of).select(
        "product_id", "current_revenue", "prior_revenue", growth_rate().alias("growth_rate")
    )


def quadrant(high_share: Column, high_growth: Column, low_growth: Column) -> Column:
    """Growth-share quadrant; missing growth and growth from low up to high are dogs."""
    hs = F.coalesce(high_share, F.lit(False))
    hg = F.coalesce(high_growth, F.lit(False))
    lg = F.coalesce(low_growth, F.lit(False))
    return (
        F.when(hs & hg, F.lit(STAR))
        .when(hs & lg, F.lit(CASH_COW))
        .when(~hs & hg, F.lit(QUESTION_MARK))
        .otherwise(F.lit(DOG))
    )


def _with_total(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``__total``, the sum of total_amount over all rows (or per ``by`` group).

    ``df`` is computed first, so the sales behind it are read and grouped once.
    """
    df = kept(df)
    if not by:
        return df.withColumn("__total", df.select(_sum0("total_amount", MONEY_TOTAL)).scalar())
    totals = df.groupBy(*by).agg(_sum0("total_amount", MONEY_TOTAL).alias("__total"))
    return join_on_keys(df, totals, by)


def bcg_classify(
    products: DataFrame,
    share: str | float | Decimal = "0.03",
    high: float = 20,
    low: float = 10,
    growth: str | None = None,
) -> DataFrame:
    """Add market_share, growth_rate and bcg_category to per-product metrics.

    ``share`` is a fraction of total revenue, or ``"mean"`` for the mean
    product share (revenue x number of products >= total). With ``growth``
    naming a column of supplied rates (percent), those are used as given,
    NaN counting as missing; otherwise growth is measured exactly from
    ``current_revenue`` and ``prior_revenue``.
    """
    df = _with_total(products)
    total = F.col("__total")
    if share == "mean":
        n = df.select(F.count(F.lit(1))).scalar()
        high_share = F.col("total_amount") * n >= total
    else:
        high_share = F.col("total_amount") >= total * F.lit(Decimal(str(share)))
    if growth is None:
        rate = growth_rate()
        high_growth = measured_growth_at_least(high)
        low_growth = measured_growth_below(low)
    else:
        rate = nan_to_null(F.col(growth).cast("double"))
        high_growth = rate >= F.lit(float(high))
        low_growth = rate < F.lit(float(low))
    return df.withColumns(
        {
            "market_share": exact_share("total_amount", total),
            "growth_rate": rate,
            "bcg_category": quadrant(high_share, high_growth, low_growth),
        }
    ).drop("__total")


def abc_classify(products: DataFrame, a: float = 80, b: float = 95, by: Sequence[str] = ()) -> DataFrame:
    """Add revenue_pct, cumulative_pct and abc_class (A, B or C).

    Products are ordered by revenue descending, then product_id. The running
    share includes the product itself, so the product that crosses ``a``
    percent is B and a sole product is C. If the total is not positive both
    percentages are NULL and every class is C. With ``by`` the classes are
    formed within each group.
    """
    base = _with_total(products, by)
    ranked = running_sum(base, "total_amount", [F.desc("total_amount"), "product_id"], by, out="__running")
    total = F.col("__total")
    running = F.col("__running")
    positive = total > 0
    cls = (
        F.when(~positive, F.lit("C"))
        .when(running * F.lit(100) <= total * F.lit(Decimal(str(a))), F.lit("A"))
        .when(running * F.lit(100) <= total * F.lit(Decimal(str(b))), F.lit("B"))
        .otherwise(F.lit("C"))
    )
    null = F.lit(None).cast("double")
    return ranked.withColumns(
        {
            "revenue_pct": F.when(positive, exact_share("total_amount", total, 100.0)).otherwise(null),
            "cumulative_pct": F.when(positive, exact_share(running, total, 100.0)).otherwise(null),
            "abc_class": cls,
        }
    ).drop("__total", "__running")


def revenue_bands(products: DataFrame, widest: float) -> list[tuple[float, Decimal]]:
    """Bounds of revenue bands in ascending order, each with the revenue of all products in its band or above.

    No band holds more than ``widest`` of all revenue, unless its products all
    sell the same. Each pass adds up the bands and splits those that hold more,
    so products are neither sorted nor shuffled, and the bands are some hundred
    to some ten thousand, however many products there are.
    """
    amount, bounds = F.col("total_amount"), [-math.inf, 0.0]
    while True:
        banded = Bucketizer(splits=[*bounds, math.inf], inputCol="amount", outputCol="band").transform(products.select("total_amount", amount.cast("double").alias("amount")))
        sums = banded.groupBy("band").agg(F.sum("total_amount").alias("sum"), F.sum(F.abs(amount)).alias("size"), F.min("amount").alias("low"), F.max("amount").alias("high"))
        bands = sorted(sums.collect(), key=lambda band: band.band)
        most = float(sum(band.sum for band in bands)) * widest
        wide = [band for band in bands if band.size > most and band.low < band.high]
        if not wide:
            break
        steps = [i / BAND_PARTS for i in range(1, BAND_PARTS)]
        bounds = sorted({*bounds, *(band.low + (band.high - band.low) * step for band in wide for step in steps), *(band.high for band in wide)})
    upward, above = [], Decimal(0)
    for band in reversed(bands):
        above += band.sum
        upward.append((band.low, above))
    return upward[::-1]


def approx_abc_classify(products: DataFrame, a: float = 80, b: float = 95, error: float = 0.1) -> DataFrame:
    """Like ``abc_classify``, but cumulative_pct may be ``error`` percentage points off, which saves sorting the products.

    Products that sell the same share a value. The class follows from it.
    """
    products = kept(products)
    bands = revenue_bands(products, error / 100)
    total = bands[0][1] if bands else Decimal(0)
    null = F.lit(None).cast("double")
    if total <= 0:
        return products.withColumns({"revenue_pct": null, "cumulative_pct": null, "abc_class": F.lit("C")})
    lows = [low for low, _ in bands]
    shares = F.array(*(F.lit(float(above * 100 / total)) for _, above in bands))
    banded = Bucketizer(splits=[-math.inf, *lows, math.inf], inputCol="__amount", outputCol="__band").transform(products.withColumn("__amount", F.col("total_amount").cast("double")))
    share = F.col("cumulative_pct")
    return banded.withColumn("cumulative_pct", F.element_at(shares, F.col("__band").cast("int"))).withColumns(
        {
            "revenue_pct": exact_share("total_amount", F.lit(total), 100.0),
            "abc_class": F.when(share <= a, "A").when(share <= b, "B").otherwise("C"),
        }
    ).drop("__amount", "__band")


ABC_COLUMNS = ["product_id", "total_amount", "margin", "quantity", "revenue_pct", "cumulative_pct", "abc_class"]
BCG_COLUMNS = ["product_id", "total_amount", "margin", "quantity", "market_share", "growth_rate", "bcg_category"]
PORTFOLIO_COLUMNS = [*ABC_COLUMNS, "market_share", "growth_rate", "bcg_category"]


def product_portfolio(products: DataFrame, share: str | float | Decimal = "0.03") -> DataFrame:
    """ABC class and growth-share quadrant per product, rounded as the report shows them.

    Both analyses come from the same per-product metrics, so no join is
    needed: the quadrant is a projection and the class one running sum.
    """
    both = abc_classify(bcg_classify(products, share=share))
    return both.select(
        *ABC_COLUMNS,
        round_half_even("market_share", 4).alias("market_share"),
        round_half_even("growth_rate", 1).alias("growth_rate"),
        "bcg_category",
    )


def _class_mix(df: DataFrame, key: Sequence[str], with_margin: bool) -> DataFrame:
    aggs = [
        F.count(F.lit(1)).alias("products"),
        _sum0("total_amount", MONEY_TOTAL).alias("total_amount"),
    ]
    if with_margin:
        aggs.append(_sum0("margin", MONEY_TOTAL).alias("margin"))
    per_class = df.groupBy(*key).agg(*aggs)
    # At most one row per class label.
    overall = F.sum("total_amount").over(Window.partitionBy())
    return per_class.withColumn("revenue_pct", exact_share("total_amount", overall, 100.0))


def abc_revenue_mix(abc: DataFrame) -> DataFrame:
    """Products, revenue, margin and revenue share per ABC class."""
    return _class_mix(abc, ["abc_class"], with_margin=True)


def category_revenue_mix(products: DataFrame) -> DataFrame:
    """Products, revenue, margin, units and revenue share per category of ``products``."""
    mix = products.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"),
        *(_sum0(name, MONEY_TOTAL).alias(name) for name in ("total_amount", "margin")),
        _sum0("quantity", "bigint").alias("quantity"),
    )
    # A catalog has few categories, so their total fits in one task.
    overall = F.sum("total_amount").over(Window.partitionBy())
    return mix.withColumn("revenue_pct", exact_share("total_amount", overall, 100.0))


def bcg_quadrant_summary(bcg: DataFrame) -> DataFrame:
    """Products, revenue and revenue share per growth-share quadrant."""
    return _class_mix(bcg, ["bcg_category"], with_margin=False)


def abc_bcg_matrix(portfolio: DataFrame) -> DataFrame:
    """Products and revenue per (ABC class, quadrant) cell."""
    return portfolio.groupBy("abc_class", "bcg_category").agg(
        F.count(F.lit(1)).alias("products"),
        _sum0("total_amount", MONEY_TOTAL).alias("total_amount"),
    )


def growth_band(rate: Column, high: float = 20, low: float = 10) -> Column:
    return (
        F.when(rate.isNull(), F.lit("none"))
        .when(rate >= F.lit(float(high)), F.lit("high"))
        .when(rate >= F.lit(float(low)), F.lit("mid"))
        .otherwise(F.lit("low"))
    )


def growth_band_disagreements(growth: DataFrame, estimates: DataFrame, high: float = 20, low: float = 10) -> DataFrame:
    """Products whose supplied growth estimate lies in another band than measured growth.

    The measured band is decided exactly from current and prior revenue.
    """
    supplied = estimates.select("product_id", nan_to_null(F.col("growth_rate")).alias("supplied_growth"))
    measured_band = (
        F.when(F.col("prior_revenue") <= 0, F.lit("none"))
        .when(measured_growth_at_least(high), F.lit("high"))
        .when(measured_growth_at_least(low), F.lit("mid"))
        .otherwise(F.lit("low"))
    )
    joined = growth.join(supplied, "product_id", "left")
    return (
        joined.select(
            "product_id",
            F.col("growth_rate").alias("measured_growth"),
            "supplied_growth",
            measured_band.alias("measured_band"),
            growth_band(F.col("supplied_growth"), high, low).alias("supplied_band"),
        )
        .where(F.col("measured_band") != F.col("supplied_band"))
    )


def growth_estimate_check(estimates: DataFrame, periods: DataFrame, tx: DataFrame, high: float = 20, low: float = 10) -> DataFrame:
    """Each supplied growth rate beside the growth measured over the very period that it describes.

    ``periods`` has a start (included) and an end (excluded) for a product.
    Prior revenue is that of the same period 365 days earlier. Without a whole
    period nothing is measured. same_band tells whether both rates are at least
    ``high``, both from ``low`` up to it, or both below.
    """
    start, end, sold = F.col("period_start"), F.col("period_end"), F.col("transaction_date")
    year = F.make_dt_interval(F.lit(365))
    periods = periods.select("product_id", "period_start", "period_end")
    current, prior = (sold >= start) & (sold < end), (sold >= start - year) & (sold < end - year)
    lines = tx.select("product_id", "transaction_date", "total_amount").join(periods.where(start < end), "product_id").where(current | prior)
    revenue = lines.groupBy("product_id").agg(
        *(_sum0(F.when(inside, F.col("total_amount")), MONEY_SUM).alias(name) for name, inside in (("current_revenue", current), ("prior_revenue", prior)))
    )
    rates = estimates.select("product_id", nan_to_null(F.col("growth_rate")).alias("supplied_growth"))
    rows = rates.join(periods, "product_id", "left").join(revenue, "product_id", "left")
    for name in ("current_revenue", "prior_revenue"):
        rows = rows.withColumn(name, F.when(start < end, F.coalesce(F.col(name), F.lit(0).cast(MONEY_SUM))))
    supplied, both = F.col("supplied_growth"), F.col("supplied_growth").isNotNull() & (F.col("prior_revenue") > 0)
    same = (measured_growth_at_least(high) == (supplied >= high)) & (measured_growth_at_least(low) == (supplied >= low))
    return rows.select(
        "product_id", "period_start", "period_end", "current_revenue", "prior_revenue", "supplied_growth",
        growth_rate().alias("measured_growth"), F.when(both, same).alias("same_band"),
    )
