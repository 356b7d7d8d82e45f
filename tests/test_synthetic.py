"""Generated draws and sales follow their weights, formats and seeds."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from ledgerlens.plans import synthetic as jobs
from ledgerlens.sources import synthetic
from ledgerlens.sources.tables import read_product_catalog


def _weights(spark, data_dir):
    w = {}
    for r in read_product_catalog(spark, data_dir).select("product_id", "market_weight").collect():
        x = r.market_weight
        w[r.product_id] = float(x) if x is not None and not math.isnan(float(x)) and float(x) > 0 else 0.0
    return w


def _within_four_sd(counts: Counter, weights: dict, n: int) -> None:
    total = sum(weights.values())
    for pid, w in weights.items():
        p = w / total
        if p == 0:
            assert counts.get(pid, 0) == 0, pid
            continue
        sd = math.sqrt(n * p * (1 - p))
        assert abs(counts.get(pid, 0) - n * p) <= 4 * sd + 1e-9, pid
    assert set(counts) <= {pid for pid, w in weights.items() if w > 0}


def test_weighted_draws_follow_weights_and_ignore_partitioning(spark, sf001):
    n = 100_000
    draws = jobs.weighted_product_draws(spark, sf001, n=n)
    rows = draws.collect()
    assert sorted(r.draw_no for r in rows) == list(range(n))
    _within_four_sd(Counter(r.product_id for r in rows), _weights(spark, sf001), n)
    catalog = read_product_catalog(spark, sf001).repartition(7)
    again = synthetic.weighted_draws(spark, catalog, n, seed=jobs.SEED)
    assert draws.exceptAll(again).count() == 0


def test_made_up_weights_skip_zero_and_null(spark):
    # Made-up catalog for the test: one zero, one null and one NaN weight.
    catalog = spark.createDataFrame(
        [("A", 1.0), ("B", 0.0), ("C", None), ("D", float("nan")), ("E", 3.0)],
        "product_id string, market_weight double",
    )
    counts = Counter(r.product_id for r in synthetic.weighted_draws(spark, catalog, 20_000).collect())
    assert set(counts) == {"A", "E"}
    _within_four_sd(counts, {"A": 1.0, "B": 0.0, "C": 0.0, "D": 0.0, "E": 3.0}, 20_000)


def test_generated_sales_are_reproducible_and_consistent(spark, sf001):
    n = 200_000
    sales = jobs.generate_transactions(spark, sf001, n=n)
    stats = sales.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("transaction_id").alias("ids"),
        F.avg("quantity").alias("mean_quantity"),
        F.min("quantity").alias("qmin"),
        F.max("quantity").alias("qmax"),
        F.min("transaction_date").alias("first"),
        F.max("transaction_date").alias("last"),
        F.count_if(F.col("total_amount") != F.col("quantity") * F.col("unit_price")).alias("bad_amount"),
        F.count_if(F.col("margin") != F.col("total_amount") - F.col("total_cost")).alias("bad_margin"),
        F.count_if(~F.col("transaction_id").rlike("^TRX_[0-9]{5,}$")).alias("bad_id"),
        F.count_if(~F.col("customer_id").rlike("^CUST_[0-9]{4,}$")).alias("bad_customer"),
    ).first()
    assert stats.rows == n and stats.ids == n
    assert abs(stats.mean_quantity - 5) <= 0.05
    assert (stats.qmin, stats.qmax) == (1, 9)
    assert str(stats.first) >= "2023-01-02" and str(stats.last) <= "2025-01-01 00:00:00"
    assert stats.bad_amount == stats.bad_margin == stats.bad_id == stats.bad_customer == 0
    counts = Counter(r.product_id for r in sales.select("product_id").collect())
    _within_four_sd(counts, _weights(spark, sf001), n)
    assert sales.exceptAll(jobs.generate_transactions(spark, sf001, n=n)).count() == 0
