"""Exact and approximate quintile edges, and quintile scores.

Scores follow pandas' ``qcut`` with five bins: for a value with ``r - 1``
values strictly below it among ``n``, the bin is
``max(1, ceil(5 (r - 1) / (n - 1)))`` (1 when n is 1). The same bin is
``1 + #{k in 1..4 : x > v[floor((n - 1) k / 5)]}``, where ``v`` is the sorted
population, so scoring needs only four order statistics per metric. They are
found in two passes. The first counts customers in narrow bins of each metric,
which tells the bins that hold an order statistic. The second makes the
histogram (one row per distinct value) of these bins alone, with a distributed
running count. The result is exact and is applied to every customer in one
projection: the customer rows are never sorted or shuffled for scoring.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerlens.operators.distribution import running_sum
from ledgerlens.session import kept

RFM_METRICS = ("recency", "frequency", "monetary")
QUINTILES = 5
VALUE_TYPE = DecimalType(38, 2)
#: Bins for each e-fold of a metric: a bin spans half a percent of its values' size.
BINS_PER_E_FOLD = 200


def _positions(n: Column, k: int) -> tuple[Column, Column]:
    """Index floor((n-1)k/5) and the remainder of (n-1)k over 5."""
    scaled = (n - 1) * F.lit(k)
    return F.floor(scaled / QUINTILES).cast("long"), F.pmod(scaled, F.lit(QUINTILES))


def _bin_number(value: Column) -> Column:
    """The bin of a value. Larger values never have a lower bin, and NULLs have the lowest."""
    size = F.floor(F.log1p(F.abs(value.cast("double"))) * BINS_PER_E_FOLD).cast("int")
    return F.coalesce(F.when(value < 0, -size).otherwise(size), F.lit(-(2**31)))


def _wanted_positions(n: Column) -> Column:
    """The positions in the sort order that the six edges are made from."""
    wanted = []
    for k in range(QUINTILES + 1):
        idx, rem = _positions(n, k)
        wanted += [idx, F.when(rem > 0, idx + 1).otherwise(idx)]
    return F.array_distinct(F.array(*wanted))


def _positions_by_bin(metrics: DataFrame, cols: Sequence[str], by: Sequence[str]) -> DataFrame:
    """by..., metric, bin, n, ``before`` (how many values lie in lower bins) and the wanted positions in the bin."""
    groups = [*by, "metric"]
    bins = metrics.select(*by, *[_bin_number(F.col(c)).alias(c) for c in cols]).unpivot(list(by), list(cols), "metric", "bin")
    counts = bins.groupBy(*groups, "bin").agg(F.count(F.lit(1)).alias("cnt"))
    # A group has a few thousand bins at most, however many customers.
    whole = Window.partitionBy(*groups)
    before = F.coalesce(F.sum("cnt").over(whole.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = counts.select(*groups, "bin", "cnt", F.sum("cnt").over(whole).alias("n"), before.alias("before"))
    inside = F.filter(_wanted_positions(F.col("n")), lambda p: (p >= F.col("before")) & (p < F.col("before") + F.col("cnt")))
    return placed.select(*groups, "bin", "n", "before", inside.alias("pos")).where(F.size("pos") > 0)


def order_statistics(metrics: DataFrame, cols: Sequence[str] = RFM_METRICS, by: Sequence[str] = ()) -> DataFrame:
    """Quintile edges and order statistics per (by, metric).

    Columns: by..., metric, n, edge_0..edge_5 (double), o_1..o_4 (the values
    v[floor((n-1)k/5)], exact), repeated_edges (two of the six edges equal,
    compared exactly). ``metrics`` is read twice.
    """
    groups = [*by, "metric"]
    # At most twelve rows for each metric and group.
    bins = kept(_positions_by_bin(metrics, cols, by))
    values = metrics.select(*by, *[F.struct(_bin_number(F.col(c)).alias("bin"), F.col(c).cast(VALUE_TYPE).alias("value")).alias(c) for c in cols])
    values = values.unpivot(list(by), list(cols), "metric", "at").select(*groups, "at.bin", "at.value")
    in_bins = values.join(F.broadcast(bins.select(*groups, "bin")), [*groups, "bin"])
    histogram = in_bins.groupBy(*groups, "bin", "value").agg(F.count(F.lit(1)).alias("cnt"))
    ranked = running_sum(histogram, "cnt", ["value"], [*groups, "bin"], inclusive=False, out="below")
    ranked = ranked.join(F.broadcast(bins), [*groups, "bin"]).withColumn("below", F.col("below") + F.col("before"))

    hits = (
        ranked.select(*groups, "n", "value", "below", "cnt", "pos")
        .select(*groups, "n", "value", F.explode(F.filter("pos", lambda p: (p >= F.col("below")) & (p < F.col("below") + F.col("cnt")))).alias("p"))
    )
    found = hits.groupBy(*groups).agg(
        F.first("n").alias("n"),
        F.map_from_entries(F.collect_list(F.struct("p", "value"))).alias("v"),
    )

    five_edges = []
    cols_out = [*groups, "n"]
    for k in range(QUINTILES + 1):
        idx, rem = _positions(F.col("n"), k)
        lo = F.element_at("v", idx)
        hi = F.element_at("v", F.when(rem > 0, idx + 1).otherwise(idx))
        # 5 * edge_k, exact: 5 v[i] + rem (v[i+1] - v[i]).
        five = (lo * F.lit(5) + (hi - lo) * rem).cast(DecimalType(38, 2))
        five_edges.append(five)
        cols_out.append((five / F.lit(5)).cast("double").alias(f"edge_{k}"))
    for k in range(1, QUINTILES):
        idx, _ = _positions(F.col("n"), k)
        cols_out.append(F.element_at("v", idx).alias(f"o_{k}"))
    repeated = F.lit(False)
    for a, b in zip(five_edges, five_edges[1:]):
        repeated = repeated | (a == b)
    cols_out.append(repeated.alias("repeated_edges"))
    return found.select(*cols_out)


def quantile_edges(metrics: DataFrame, cols: Sequence[str] = RFM_METRICS) -> DataFrame:
    """One row per metric with its six quintile edges as doubles."""
    stats = order_statistics(metrics, cols)
    return stats.select("metric", *[f"edge_{k}" for k in range(QUINTILES + 1)])


def _sketch(metrics: DataFrame, cols: Sequence[str], accuracy: int) -> DataFrame:
    """One row: exact min and max, and sketch quintiles 1..4, per metric (decimals)."""
    probs = [k / QUINTILES for k in range(1, QUINTILES)]
    aggs = []
    for c in cols:
        v = F.col(c).cast(VALUE_TYPE)
        aggs += [
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
            F.percentile_approx(v, probs, accuracy).alias(f"{c}__mid"),
        ]
    return metrics.agg(*aggs)


def approx_quantile_edges(metrics: DataFrame, cols: Sequence[str] = RFM_METRICS, accuracy: int = 10_000) -> DataFrame:
    """Quintile edges from a mergeable quantile sketch, for very large customer bases.

    edge_0 and edge_5 are the exact minimum and maximum; edges 1 to 4 are
    values the metric takes, each within n / accuracy ranks of its exact
    position. One aggregation pass with partial aggregation, no sort.
    """
    row = _sketch(metrics, cols, accuracy)
    per_metric = [
        row.select(
            F.lit(c).alias("metric"),
            F.col(f"{c}__min").cast("double").alias("edge_0"),
            *[F.col(f"{c}__mid")[k - 1].cast("double").alias(f"edge_{k}") for k in range(1, QUINTILES)],
            F.col(f"{c}__max").cast("double").alias("edge_5"),
        )
        for c in cols
    ]
    out = per_metric[0]
    for other in per_metric[1:]:
        out = out.unionByName(other)
    return out


def _bin(value: Column, cuts: Sequence[Column]) -> Column:
    """1 + the number of cut points strictly below the value."""
    total = F.lit(1)
    for cut in cuts:
        total = total + F.when(value > cut, 1).otherwise(0)
    return total.cast("int")


def _score_columns(
    scored: DataFrame,
    cut_prefix: str,
    on_duplicate_edges: str,
    reverse: Sequence[str],
    cols: Sequence[str],
) -> DataFrame:
    out = scored
    for c in cols:
        score = _bin(F.col(c).cast(VALUE_TYPE), [F.col(f"{c}{cut_prefix}{k}") for k in range(1, QUINTILES)])
        if c in reverse:
            score = (F.lit(QUINTILES + 1) - score).cast("int")
        if on_duplicate_edges == "raise":
            failure = F.raise_error(F.lit(f"quintile edges of {c} repeat; qcut cannot form five bins")).cast("boolean")
            out = out.where(F.when(F.col(f"{c}__repeated"), failure).otherwise(True))
        out = out.withColumn(f"{c[0]}_score", score.cast("int"))
    return out


def quantile_scores(
    metrics: DataFrame,
    cols: Sequence[str] = RFM_METRICS,
    reverse: Sequence[str] = ("recency",),
    on_duplicate_edges: str = "raise",
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``r_score``, ``f_score``, ``m_score`` (first letter of each metric).

    Equal values get equal scores. Metrics in ``reverse`` score 6 minus their
    bin, so a low recency scores high. With ``on_duplicate_edges="raise"``
    the job fails when two of a metric's six edges are equal, as ``qcut``
    does; ``"keep"`` scores by the rank formula regardless. ``by`` scores
    each group (for example each snapshot date) against its own population.
    """
    if on_duplicate_edges not in ("raise", "keep"):
        raise ValueError("on_duplicate_edges must be 'raise' or 'keep'")
    stats = order_statistics(metrics, cols, by)
    wide_cols = []
    for c in cols:
        is_c = F.col("metric") == c
        wide_cols += [F.max(F.when(is_c, F.col(f"o_{k}"))).alias(f"{c}__o{k}") for k in range(1, QUINTILES)]
        wide_cols.append(F.max(F.when(is_c, F.col("repeated_edges"))).alias(f"{c}__repeated"))
    wide = stats.groupBy(*by).agg(*wide_cols)
    # One row per group (a single row without groups); groups are snapshots.
    # Without groups every customer meets that one broadcast row: no pairs
    # are formed, and the scoring stays in the scan's projection.
    joined = metrics.join(F.broadcast(wide), list(by)) if by else metrics.crossJoin(F.broadcast(wide))
    scored = _score_columns(joined, "__o", on_duplicate_edges, reverse, cols)
    return scored.drop(*[c for c in wide.columns if c not in by])


def approx_quantile_scores(
    metrics: DataFrame,
    cols: Sequence[str] = RFM_METRICS,
    reverse: Sequence[str] = ("recency",),
    accuracy: int = 10_000,
) -> DataFrame:
    """Scores from sketch edges: bin = 1 + number of edges 1..4 below the value."""
    row = _sketch(metrics, cols, accuracy)
    wide = row.select(
        *[F.col(f"{c}__mid")[k - 1].alias(f"{c}__e{k}") for c in cols for k in range(1, QUINTILES)]
    )
    joined = metrics.crossJoin(F.broadcast(wide))
    scored = _score_columns(joined, "__e", "keep", reverse, cols)
    return scored.drop(*wide.columns)
