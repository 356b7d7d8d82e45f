"""Baskets in slices, forecasts against what customers went on to spend."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from ledgerlens.operators import forecasts
from ledgerlens.sources.tables import read_sale_records


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_forecast_finds_the_best_customers_and_the_total(spark, request, folder):
    tx = read_sale_records(spark, request.getfixturevalue(folder))
    rows = forecasts.proved_forecast(tx).collect()
    latest = F.lit(tx.agg(F.max("transaction_date")).first()[0].isoformat(sep=" ")).cast("timestamp_ntz")
    time, span = F.col("transaction_date"), F.make_dt_interval(F.lit(180))
    before = tx.where((time > latest - 2 * span) & (time <= latest - span)).groupBy("customer_id").agg(F.sum("total_amount").alias("spent"))
    spent = {r.customer_id: float(r.spent or 0) for r in before.collect()}
    actual, tenth = {r.customer_id: float(r.actual_spend) for r in rows}, -(-len(rows) // 10)
    assert len(rows) == len(actual) == tx.where(time <= latest - span).where("customer_id IS NOT NULL").select("customer_id").distinct().count()
    assert all(r.forecast_spend >= 0 for r in rows) and len(rows) >= 1000
    reached = sum(actual[r.customer_id] for r in sorted(rows, key=lambda r: -r.forecast_spend)[:tenth])
    assert reached >= sum(actual[c] for c in sorted(actual, key=lambda c: -spent.get(c, 0))[:tenth])
    assert abs(sum(r.forecast_spend for r in rows) / sum(actual.values()) - 1) < 0.25


def test_later_sales_change_no_forecast(spark, sf0001):
    tx, cut = read_sale_records(spark, sf0001), "2024-07-01 00:00:00"
    other = tx.withColumn("total_amount", F.when(F.col("transaction_date") > cut, 9).otherwise(F.col("total_amount")).cast("decimal(18,2)"))
    known = {r.customer_id: r.forecast_spend for r in forecasts.spend_forecast(tx, cut).collect()}
    got = {r.customer_id: r.forecast_spend for r in forecasts.spend_forecast(other, cut).collect()}
    assert got == pytest.approx(known, rel=1e-12) and forecasts.proved_forecast(tx.where("false")).count() == 0
