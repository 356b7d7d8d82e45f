"""Customer scores after each of very many steps, kept as the changes alone.

Scoring every customer anew after each delivered file costs customers times
files. Most scores stay as they are from one file to the next, so this module
finds the steps at which a customer's scores do change, and gives one row for
each stretch of steps between them. The scores are those of ``score_metrics``,
each step against its own population.

A score depends on four limits of its metric, and these are values that
customers have. They are found for all steps at once: customers are counted in
bins of values, with the steps at which they come and go, and the exact value is
then looked up in the bin that holds it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.history import SNAPSHOT
from ledgerlens.operators.quantiles import QUINTILES, RFM_METRICS, VALUE_TYPE
from ledgerlens.operators.rfm import assign_segments, rfm_code
from ledgerlens.session import kept

DAY = 86_400_000_000  # microseconds
#: Counts are made for every bin and step, so bins are coarser than for a single population.
BINS_PER_E_FOLD = 50
LIMITS = range(1, QUINTILES)


def _micros(moment: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(moment))


def _values() -> dict[str, tuple[Column, Column]]:
    """Value and bin per metric. Recency moves with every step, but its order is that of the last purchases, backwards."""
    age = -_micros("last_purchase")
    values = {"recency": (age, F.floor(age / (7 * DAY)))}
    for c in ("frequency", "monetary"):
        size = F.floor(F.log1p(F.abs(F.col(c).cast("double"))) * BINS_PER_E_FOLD)
        values[c] = (F.col(c), F.when(F.col(c) < 0, -size).otherwise(size))
    return {c: (value.cast(VALUE_TYPE), bin_.cast("int")) for c, (value, bin_) in values.items()}


def steps_of_stretches(rows: DataFrame, by: list[str], last: int, count: str) -> DataFrame:
    """How many stretches of each ``by`` group hold at each step; groups without any are absent.

    ``rows`` has since and until, the first and last step of a stretch.
    """
    ends = F.array(F.struct(F.col("since").alias(SNAPSHOT), F.lit(1).alias("n")), F.struct((F.col("until") + 1).alias(SNAPSHOT), F.lit(-1).alias("n")))
    moves = rows.select(*by, F.inline(ends)).groupBy(*by, SNAPSHOT).agg(F.sum("n").alias("n"))
    over_time = Window.partitionBy(*by).orderBy(SNAPSHOT)
    sizes = moves.select(*by, F.col(SNAPSHOT).alias("since"), (F.lead(SNAPSHOT, 1, last + 1).over(over_time) - 1).alias("until"), F.sum("n").over(over_time).alias(count))
    return sizes.where((F.col(count) > 0) & (F.col("since") <= F.col("until"))).select(F.explode(F.sequence("since", "until")).alias(SNAPSHOT), *by, count)


def sort_keys(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decimals as byte strings in the same order; 64-bit numbers cannot hold all of them."""
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    raw = np.frombuffer(values.buffers()[1], np.uint8)[16 * values.offset : 16 * (values.offset + len(values))]
    big_endian = raw.reshape(-1, 16)[:, ::-1].copy()
    big_endian[:, 0] ^= 0x80
    return big_endian.view("S16").ravel()


def _values_at_ranks(stretches: pa.Table, asked: pa.Table) -> pa.Table:
    """For each step asked about, the value at a place in the sort order of the values that hold then."""
    _, first, code = np.unique(sort_keys(stretches["value"]), return_index=True, return_inverse=True)
    n = np.asarray(stretches["n"])
    order = np.argsort(np.asarray(stretches[SNAPSHOT]), kind="stable")
    code, n, at = code[order], n[order], np.asarray(stretches[SNAPSHOT])[order]
    asked = asked.sort_by(SNAPSHOT)
    counts, done, found = np.zeros(len(first), dtype=np.int64), 0, []
    for end, rank in zip(np.searchsorted(at, np.asarray(asked[SNAPSHOT]), side="right"), np.asarray(asked["rank"])):
        np.add.at(counts, code[done:end], n[done:end])
        done = end
        found.append(np.searchsorted(np.cumsum(counts), rank, side="right"))
    value = stretches["value"].take(pa.array(first[found]))
    return pa.table([asked["metric"], asked["k"], asked[SNAPSHOT], value], names=["metric", "k", SNAPSHOT, "value"])


def score_limits(totals: DataFrame, dates: DataFrame, last: int) -> DataFrame:
    """metric, k, snapshot, value: a customer's bin is 1 and one more for each k whose value is below the customer's.

    ``totals`` is read twice.
    """
    values = _values()
    long = totals.select("since", "until", *[F.struct(b.alias("bin"), v.alias("value")).alias(c) for c, (v, b) in values.items()])
    long = long.unpivot(["since", "until"], list(values), "metric", "at").select("since", "until", "metric", "at.bin", "at.value")
    sizes = steps_of_stretches(long, ["metric", "bin"], last, "size")
    whole = Window.partitionBy("metric", SNAPSHOT)
    upto = F.sum("size").over(whole.orderBy("bin").rowsBetween(Window.unboundedPreceding, 0))
    placed = sizes.select("*", F.sum("size").over(whole).alias("n"), (upto - F.col("size")).alias("before"))
    places = F.array(*[F.struct(F.lit(k).alias("k"), (F.floor((F.col("n") - 1) * k / QUINTILES) - F.col("before")).alias("rank")) for k in LIMITS])
    asked = kept(placed.select("metric", "bin", SNAPSHOT, F.inline(F.filter(places, lambda p: (p["rank"] >= 0) & (p["rank"] < F.col("size"))))))
    ends = F.array(F.struct(F.col("since").alias(SNAPSHOT), F.lit(1).alias("n")), F.struct((F.col("until") + 1).alias(SNAPSHOT), F.lit(-1).alias("n")))
    moves = long.join(F.broadcast(asked.select("metric", "bin").distinct()), ["metric", "bin"]).select("metric", "bin", "value", F.inline(ends))
    moves = moves.groupBy("metric", "bin", "value", SNAPSHOT).agg(F.sum("n").alias("n"))
    found = moves.groupBy("metric", "bin").cogroup(asked.groupBy("metric", "bin")).applyInArrow(_values_at_ranks, f"metric string, k int, {SNAPSHOT} int, value decimal(38,2)")
    # The oldest purchase that still has no more days than the limit, in whole days before the step's date.
    now = _micros("analysis_date")
    since = now + F.col("value").cast("long")
    in_days = (since - since % DAY + DAY - 1 - now).cast(VALUE_TYPE)
    return found.join(F.broadcast(dates), SNAPSHOT).select("metric", "k", SNAPSHOT, F.when(F.col("metric") == "recency", in_days).otherwise(F.col("value")).alias("value"))


class ScoreStretches:
    """Splits rows of totals where a limit passes the customer's value. Holds twelve numbers for each step."""

    def __init__(self, limits: pa.Table, steps: int):
        self.levels, self.limits = [], []
        for metric in RFM_METRICS:
            own = limits.filter(pa.compute.equal(limits["metric"], metric))
            levels, code = np.unique(sort_keys(own["value"]), return_inverse=True)
            table = np.zeros((len(LIMITS), steps), dtype=np.int64)
            table[np.asarray(own["k"]) - 1, np.asarray(own[SNAPSHOT])] = code
            self.levels.append(levels)
            self.limits.append(table)

    def passed(self, code: np.ndarray, since: np.ndarray, until: np.ndarray, limits: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows, and steps within them, at which one of the limits comes to lie on the other side of the row's value."""
        order = np.argsort(code)
        for limit in limits:
            steps = np.flatnonzero(np.diff(limit)) + 1
            low, high = np.minimum(limit[steps - 1], limit[steps]), np.maximum(limit[steps - 1], limit[steps])
            begin, end = (np.searchsorted(code[order], x, side="right") for x in (low, high))
            n = end - begin
            row = order[np.arange(n.sum()) + np.repeat(begin - np.cumsum(n) + n, n)]
            step = np.repeat(steps, n)
            inside = (since[row] < step) & (step <= until[row])
            yield row[inside], step[inside]

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            since, until = (np.asarray(rows.column(c), dtype=np.int64) for c in ("since", "until"))
            codes = [np.searchsorted(levels, sort_keys(rows.column(f"{c}_value"))) for c, levels in zip(RFM_METRICS, self.levels)]
            cuts = [(np.arange(len(rows)), since)]
            for code, limits in zip(codes, self.limits):
                cuts += self.passed(code, since, until, limits)
            width = self.limits[0].shape[1]
            row, step = np.divmod(np.unique(np.concatenate([row * width + step for row, step in cuts])), width)
            bins = np.stack([1 + (code[row] > limits[:, step]).sum(axis=0) for code, limits in zip(codes, self.limits)])
            # Two limits may pass at once and leave the scores as they were.
            new = np.append(True, (np.diff(row) != 0) | (np.diff(bins) != 0).any(axis=0))[: len(row)]
            row, step, bins = row[new], step[new], bins[:, new].astype(np.int32)
            ends = np.where(np.append(np.diff(row) != 0, True)[: len(row)], until[row], np.append(step[1:], 0)[: len(row)] - 1)
            scores = [QUINTILES + 1 - bins[0], bins[1], bins[2]]
            same = rows.select(["customer_id", "last_purchase", "frequency", "monetary"]).take(pa.array(row))
            columns = [pa.array(step.astype(np.int32)), pa.array(ends.astype(np.int32)), *same.columns, *map(pa.array, scores)]
            yield pa.RecordBatch.from_arrays(columns, names=["since", "until", *same.schema.names, "r_score", "f_score", "m_score"])


def score_stretches(totals: DataFrame, dates: DataFrame, steps: int) -> DataFrame:
    """Scores and segment of each customer for each stretch of steps in which they stay the same.

    ``totals`` has a customer's last_purchase, frequency and monetary from step
    ``since`` to step ``until``, counted from 0; ``dates`` has the analysis_date
    of each snapshot (step), which never goes back. Equal quintile edges are kept.
    """
    totals = kept(totals)
    # Twelve numbers for each step, however many customers.
    limits = score_limits(totals, dates, steps - 1).toArrow()
    rows = totals.select("*", *[value.alias(f"{c}_value") for c, (value, _) in _values().items()])
    declared = "since int, until int, customer_id string, last_purchase timestamp_ntz, frequency bigint, monetary decimal(28,2), r_score int, f_score int, m_score int"
    return assign_segments(rfm_code(rows.mapInArrow(ScoreStretches(limits, steps), declared)))
