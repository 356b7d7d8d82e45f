"""Checks fail whichever columns are read, datetimes don't shift, and small weights count."""

from __future__ import annotations

import time
from datetime import datetime

import pytest

from ledgerlens.functions import instant
from ledgerlens.operators.portfolio import category_revenue_mix
from ledgerlens.operators.products import enrich_with_catalog
from ledgerlens.operators.quantiles import quantile_scores
from ledgerlens.sources.feed import classify_lines
from ledgerlens.sources.synthetic import weighted_draws
from ledgerlens.sources.tables import read_product_catalog, read_sale_records


def test_unknown_product_fails_a_count(spark, sf0001):
    sales, catalog = read_sale_records(spark, sf0001), read_product_catalog(spark, sf0001)
    assert enrich_with_catalog(sales, catalog).count() == sales.count()
    with pytest.raises(Exception, match="product missing from the catalog"):
        enrich_with_catalog(sales, catalog.limit(1)).count()


def test_repeated_edges_fail_a_count(spark):
    metrics = spark.createDataFrame([(str(i), 1, 1, 1) for i in range(10)], "customer_id string, recency long, frequency long, monetary long")
    with pytest.raises(Exception, match="quintile edges of .* repeat"):
        quantile_scores(metrics).count()


def test_instants_keep_their_text_in_any_time_zone(spark, monkeypatch):
    moment = datetime(2024, 12, 31, 23, 58, 1, 5)
    monkeypatch.setenv("TZ", "Asia/Tokyo")
    time.tzset()
    try:
        text = spark.range(1).select(instant(moment).cast("string")).first()[0]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert text == "2024-12-31 23:58:01.000005"


def test_normalised_weights_are_drawn(spark):
    items = spark.createDataFrame([(str(i), 2e-7) for i in range(10)], "product_id string, market_weight double")
    assert weighted_draws(spark, items, 500).select("product_id").distinct().count() == 10


def test_unclosed_quote_and_spare_returns_are_rejected(spark):
    rest = "C,2024-03-01,P,1,2.5,,A,2.5,,"
    lines = [f'"T1,{rest}', f"T2,{rest}\r\r", f"T3,{rest}\r", f",{rest}"]
    rows = spark.createDataFrame([("f", i, line, None) for i, line in enumerate(lines)], "file_name string, line_no long, line string, received_at timestamp_ntz")
    assert [r.status for r in classify_lines(rows).orderBy("line_no").collect()] == ["rejected", "rejected", "valid", "rejected"]


def test_category_mix_adds_up(spark):
    rows = [("P1", "A", "30.00", "3.00", 2), ("P2", "A", "45.00", "5.00", 1), ("P3", None, "25.00", None, 4)]
    sold = spark.createDataFrame(rows, "product_id string, category string, total_amount string, margin string, quantity long")
    mix = {r.category: r for r in category_revenue_mix(sold.withColumns({c: sold[c].cast("decimal(28,2)") for c in ("total_amount", "margin")})).collect()}
    assert (mix["A"].products, float(mix["A"].total_amount), float(mix["A"].margin), mix["A"].quantity, mix["A"].revenue_pct) == (2, 75.0, 8.0, 3, 75.0)
    assert (float(mix[None].margin), mix[None].revenue_pct) == (0.0, 25.0)
