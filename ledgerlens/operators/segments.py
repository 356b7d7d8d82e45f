"""Summaries of scored customers: counts, means, KPIs, profiles and drill-downs.

All inputs are the scored-customers table (one row per customer). Every
summary is a grouped aggregate with map-side partial aggregation; the
segment-level outputs have at most one row per segment label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import exact_share, round_half_even
from ledgerlens.operators.distribution import minmax_normalize
from ledgerlens.operators.rfm import SCORED_COLUMNS
from ledgerlens.schemas import MONEY_TOTAL

_METRICS = ("recency", "frequency", "monetary")


def segment_counts(scored: DataFrame) -> DataFrame:
    """Customers per segment, largest first; empty segments are absent."""
    return (
        scored.groupBy("segment")
        .agg(F.count(F.lit(1)).alias("customers"))
        .orderBy(F.desc("customers"), F.asc("segment"))
    )


def _exact_mean(c: str):
    """The mean of an integer or decimal column, from its exact sum, as a double.

    Sums are taken in integer cents so the only rounding is the final division.
    """
    if c == "monetary":
        cents = F.sum((F.col(c) * 100).cast("decimal(38,0)"))
        return cents.cast("double") / (F.count(c).cast("double") * F.lit(100.0))
    return F.sum(c).cast("double") / F.count(c).cast("double")


def segment_stats(scored: DataFrame, places: int = 2) -> DataFrame:
    """Mean recency, frequency and monetary value per segment, rounded half to even."""
    return scored.groupBy("segment").agg(
        *[round_half_even(_exact_mean(c), places).alias(c) for c in _METRICS]
    )


def segment_report(stats: DataFrame) -> DataFrame:
    """The report's table: the rounded means rounded again to 1, 1 and 2 places."""
    return stats.select(
        "segment",
        round_half_even("recency", 1).alias("recency"),
        round_half_even("frequency", 1).alias("frequency"),
        round_half_even("monetary", 2).alias("monetary"),
    )


def segment_profile(stats: DataFrame) -> DataFrame:
    """One (segment, metric, value) row per normalised segment mean.

    Minimum and maximum are taken across the segment rows (at most one per
    label). Recency is inverted so that recent segments score high.
    """
    scaled = minmax_normalize(stats, list(_METRICS), invert=("recency",))
    return scaled.unpivot("segment", list(_METRICS), "metric", "value").select(
        "segment", "metric", F.col("value").cast("double").alias("value")
    )


def distinct_segments(scored: DataFrame) -> DataFrame:
    """Segment labels in order of first appearance when customers are sorted by ID."""
    firsts = scored.groupBy("segment").agg(F.min("customer_id").alias("first_customer_id"))
    # At most one row per segment label.
    order = Window.orderBy("first_customer_id")
    return firsts.withColumn("position", F.row_number().over(order).cast("int"))


def customer_kpis(scored: DataFrame) -> DataFrame:
    """One row: customers scored, their total value and the mean value per customer."""
    return scored.agg(
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum("monetary"), F.lit(0)).cast(MONEY_TOTAL).alias("total_value"),
    ).withColumn(
        "mean_value",
        F.try_divide(F.col("total_value").cast("double"), F.col("customers").cast("double")),
    )


def customers_in_segment(scored: DataFrame, segment: str | None) -> DataFrame:
    """The customers of one segment, compared exactly; NULL or unknown gives no rows.

    Recency and frequency are whole numbers and monetary has two decimals, so
    the report's display rounding changes no value and is not applied.
    """
    if segment is None:
        return scored.select(*SCORED_COLUMNS).where(F.lit(False))
    return scored.where(F.col("segment") == F.lit(segment)).select(*SCORED_COLUMNS)


def segment_revenue_share(scored: DataFrame) -> DataFrame:
    """Customers, revenue and share of revenue per segment."""
    per_segment = scored.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum("monetary"), F.lit(0)).cast(MONEY_TOTAL).alias("revenue"),
    )
    # The share is taken across the per-segment rows, at most one per label.
    total = F.sum("revenue").over(Window.partitionBy())
    return per_segment.withColumn("revenue_pct", exact_share("revenue", total, 100.0))


def rfm_code_counts(scored: DataFrame) -> DataFrame:
    """Customers per three-digit code, with the code's segment."""
    return scored.groupBy("rfm_code").agg(
        F.min("segment").alias("segment"), F.count(F.lit(1)).alias("customers")
    )


def customer_product_sums(tx: DataFrame) -> DataFrame:
    """Lines and revenue per (customer, product), rows without a customer left out.

    Reducing sales to customer-product pairs before joining segments keeps a
    customer with a large share of all sales from flooding one join task:
    the pair table holds at most one row per product for that customer.
    """
    return (
        tx.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "product_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.coalesce(F.sum("total_amount"), F.lit(0)).cast(MONEY_TOTAL).alias("revenue"),
        )
    )


def segment_top_products(tx: DataFrame, scored: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the most revenue within each segment; ties to the lower ID."""
    pairs = customer_product_sums(tx).join(scored.select("customer_id", "segment"), "customer_id")
    per_segment = pairs.groupBy("segment", "product_id").agg(
        F.sum("revenue").cast("decimal(28,2)").alias("revenue")
    )
    order = Window.partitionBy("segment").orderBy(F.desc("revenue"), F.asc("product_id"))
    ranked = per_segment.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select("segment", "rank", "product_id", "revenue")


def segment_class_revenue(tx: DataFrame, scored: DataFrame, classes: DataFrame) -> DataFrame:
    """Lines and revenue per (customer segment, product class).

    ``classes`` maps product_id to abc_class (one row per product).
    """
    pairs = (
        customer_product_sums(tx)
        .join(scored.select("customer_id", "segment"), "customer_id")
        .join(classes.select("product_id", "abc_class"), "product_id")
    )
    return pairs.groupBy("segment", "abc_class").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("revenue").cast(MONEY_TOTAL).alias("revenue"),
    )
