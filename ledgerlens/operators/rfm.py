"""Recency, frequency and monetary value per customer, scored and segmented.

The batch scoring job is ``rfm_segmentation``: find the analysis date,
aggregate per customer, score each metric in quintiles, build the three-digit
code and name the segment by the first matching rule.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import instant, whole_days_between
from ledgerlens.operators.quantiles import quantile_scores
from ledgerlens.schemas import MONEY_SUM
from ledgerlens.session import kept


@dataclass(frozen=True)
class SegmentRule:
    """A segment label and the score bounds a customer must meet for it.

    Each bound is ``(op, threshold)`` with ``op`` one of ``">="`` or ``"<="``.
    """

    label: str
    recency: tuple[str, int]
    frequency: tuple[str, int]
    monetary: tuple[str, int]

    def condition(self) -> Column:
        cond = F.lit(True)
        for score, (op, threshold) in (
            ("r_score", self.recency),
            ("f_score", self.frequency),
            ("m_score", self.monetary),
        ):
            c = F.col(score)
            cond = cond & (c >= threshold if op == ">=" else c <= threshold)
        return cond


# Segment rules in priority order; the first match wins. 'Perdidos' can never
# match, because 'En riesgo' already takes every customer scored (1, 1, 1).
DEFAULT_RULES: tuple[SegmentRule, ...] = (
    SegmentRule("Champions", (">=", 4), (">=", 4), (">=", 4)),
    SegmentRule("Leales", (">=", 3), (">=", 3), (">=", 3)),
    SegmentRule("Potenciales", (">=", 3), (">=", 1), (">=", 2)),
    SegmentRule("En riesgo", ("<=", 2), ("<=", 2), ("<=", 2)),
    SegmentRule("Perdidos", ("<=", 1), ("<=", 1), ("<=", 1)),
)
DEFAULT_SEGMENT = "Regular"

SEGMENT_LABELS = tuple(rule.label for rule in DEFAULT_RULES) + (DEFAULT_SEGMENT,)


def analysis_date(tx: DataFrame, date_col: str = "transaction_date") -> DataFrame:
    """One row: the latest sale time, from which recency is measured."""
    return tx.agg(F.max(date_col).alias("analysis_date"))


def customer_metrics(
    tx: DataFrame,
    analysis_dates: DataFrame | Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Recency, frequency and monetary value per customer (and per ``by`` group).

    ``analysis_dates`` is either a scalar column, or a DataFrame with the
    ``by`` columns and ``analysis_date``, one row per group. Rows without a
    customer are ignored here; frequency counts rows, repeats included;
    monetary sums ``total_amount`` with NULLs skipped and is 0 if all are NULL.
    """
    per_customer = (
        tx.where(F.col("customer_id").isNotNull())
        .groupBy(*by, "customer_id")
        .agg(
            F.max("transaction_date").alias("last_purchase"),
            F.count(F.lit(1)).alias("frequency"),
            F.coalesce(F.sum("total_amount"), F.lit(0)).cast(MONEY_SUM).alias("monetary"),
        )
    )
    if isinstance(analysis_dates, Column):
        dated = per_customer.withColumn("analysis_date", analysis_dates)
    else:
        # One row per snapshot group; snapshots are few.
        dated = per_customer.join(F.broadcast(analysis_dates), list(by))
    return dated.select(
        *by,
        "customer_id",
        whole_days_between("last_purchase", "analysis_date").cast("long").alias("recency"),
        "frequency",
        "monetary",
    )


def rfm_metrics(tx: DataFrame, as_of: datetime | str | None = None) -> DataFrame:
    """Per-customer recency, frequency and monetary value.

    Without ``as_of`` the analysis date is the latest sale over all rows,
    customerless rows included. With ``as_of``, later rows are dropped first
    and ``as_of`` itself is the analysis date, so recency is never negative.
    """
    if as_of is None:
        return customer_metrics(tx, analysis_date(tx).scalar())
    cutoff = instant(as_of)
    return customer_metrics(tx.where(F.col("transaction_date") <= cutoff), cutoff)


def rfm_code(df: DataFrame) -> DataFrame:
    """Add the three-digit code in R, F, M order, such as '545'."""
    return df.withColumn(
        "rfm_code",
        F.concat(
            F.col("r_score").cast("string"),
            F.col("f_score").cast("string"),
            F.col("m_score").cast("string"),
        ),
    )


def segment_expression(rules: Sequence[SegmentRule] = DEFAULT_RULES, default: str = DEFAULT_SEGMENT) -> Column:
    """The label of the first rule that matches the row's scores."""
    expr = None
    for rule in rules:
        expr = (F.when if expr is None else expr.when)(rule.condition(), F.lit(rule.label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def assign_segments(scored: DataFrame, rules: Sequence[SegmentRule] = DEFAULT_RULES, default: str = DEFAULT_SEGMENT) -> DataFrame:
    return scored.withColumn("segment", segment_expression(rules, default))


SCORED_COLUMNS = [
    "customer_id",
    "recency",
    "frequency",
    "monetary",
    "r_score",
    "f_score",
    "m_score",
    "rfm_code",
    "segment",
]


def score_metrics(
    metrics: DataFrame,
    on_duplicate_edges: str = "raise",
    rules: Sequence[SegmentRule] = DEFAULT_RULES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Quintile scores, code and segment for a table of customer metrics."""
    scored = quantile_scores(metrics, on_duplicate_edges=on_duplicate_edges, by=by)
    return assign_segments(rfm_code(scored), rules).select(*by, *SCORED_COLUMNS)


def rfm_segmentation(
    tx: DataFrame,
    as_of: datetime | str | None = None,
    on_duplicate_edges: str = "raise",
    rules: Sequence[SegmentRule] = DEFAULT_RULES,
) -> DataFrame:
    """Transactions to scored, segmented customers (one row per customer)."""
    metrics = kept(rfm_metrics(tx, as_of))
    return score_metrics(metrics, on_duplicate_edges, rules)
