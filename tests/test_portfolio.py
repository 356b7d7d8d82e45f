"""Product summaries, Pareto classes and growth-share quadrants on small inputs."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fixtures import hand_sales, sales_frame
from ledgerlens.operators import portfolio, products
from ledgerlens.plans import products as products_plan


def _products(spark, revenues):
    rows = [(f"P{i:02d}", Decimal(v), Decimal(0), 1) for i, v in enumerate(revenues)]
    return spark.createDataFrame(rows, "product_id string, total_amount decimal(28,2), margin decimal(28,2), quantity bigint")


def _classes(spark, revenues):
    got = portfolio.abc_classify(_products(spark, revenues)).orderBy("product_id").collect()
    return [r.abc_class for r in got]


def test_hand_worked_products(spark):
    tx = hand_sales(spark)
    detail = {r.product_id: r for r in portfolio.product_portfolio(portfolio.product_period_metrics(tx)).collect()}
    expected = {
        "PROD_000": (10, 5000, 2000, 50.0, "A", 50.0, "Estrella"),
        "PROD_001": (10, 3000, 1500, 80.0, "A", 0.0, "Vaca"),
        "PROD_002": (15, 1500, 300, 95.0, "B", 14.3, "Perro"),
        "PROD_003": (6, 300, 180, 98.0, "C", -50.0, "Vaca"),
        "PROD_004": (10, 200, 100, 100.0, "C", 50.0, "Interrogante"),
    }
    for pid, (units, revenue, margin, cum, abc, growth, bcg) in expected.items():
        r = detail[pid]
        assert r.quantity == units and r.total_amount == revenue and r.margin == margin
        assert r.cumulative_pct == pytest.approx(cum)
        assert (r.abc_class, r.growth_rate, r.bcg_category) == (abc, growth, bcg)
    kpis = products.product_kpis(products.product_summary(tx)).first()
    assert (kpis.products, kpis.units, kpis.revenue) == (5, 51, Decimal("10000.00"))


def test_abc_boundaries(spark):
    assert _classes(spark, [90, 10]) == ["B", "C"]
    assert _classes(spark, [60, 20, 20]) == ["A", "A", "C"]
    assert _classes(spark, [100]) == ["C"]
    assert _classes(spark, [0, 0]) == ["C", "C"]


def _quadrants(spark, share_pct, growths):
    rows = []
    for i, g in enumerate(growths):
        rows.append((f"P{i}", Decimal(share_pct), g))
    rest = Decimal(100) - Decimal(share_pct) * len(growths)
    rows.append(("Z", rest, None))
    df = spark.createDataFrame(rows, "product_id string, total_amount decimal(28,2), supplied double")
    out = portfolio.bcg_classify(df, growth="supplied").orderBy("product_id").collect()
    return [r.bcg_category for r in out if r.product_id != "Z"]


def test_bcg_boundaries(spark):
    assert _quadrants(spark, "3", [20.0, 19.9, 10.0, 9.9, None, float("nan")]) == [
        "Estrella", "Perro", "Perro", "Vaca", "Perro", "Perro"
    ]
    assert _quadrants(spark, "2.99", [20.0, 19.9]) == ["Interrogante", "Perro"]


def test_growth_without_prior_or_current_sales(spark):
    rows = [
        ("T1", "A", datetime(2024, 12, 31), "NEW", 1, 10, 5),
        ("T2", "A", datetime(2023, 6, 1), "OLD", 1, 10, 5),
    ]
    growth = {r.product_id: r.growth_rate for r in portfolio.product_growth(sales_frame(spark, rows)).collect()}
    assert growth["NEW"] is None
    assert growth["OLD"] == -100.0


def test_average_price_rounds_half_even_and_zero_units_is_null(spark):
    df = spark.createDataFrame(
        [(Decimal("0.25"), 2), (Decimal("0.35"), 2), (Decimal("10.00"), 0), (Decimal("1.00"), 3)],
        "amount decimal(28,2), units bigint",
    )
    got = [r[0] for r in df.select(products.rounded_unit_price(F.col("amount"), F.col("units"))).collect()]
    assert got == [0.12, 0.18, None, 0.33]


def test_top_k_ties_keep_lower_id(spark):
    rows = [(f"P{i}", 10, Decimal(100 if i < 12 else 1)) for i in range(15)]
    df = spark.createDataFrame(rows, "product_id string, quantity bigint, total_amount decimal(28,2)")
    top = products.top_products_by_revenue(df).orderBy("rank").collect()
    assert [r.product_id for r in top] == sorted(f"P{i}" for i in range(12))[:10]
    assert [r.rank for r in top] == list(range(1, 11))


def test_unknown_product_fails_enrichment(spark):
    tx = hand_sales(spark)
    catalog = spark.createDataFrame(
        [("PROD_000", Decimal(1), Decimal(1), "A")],
        "product_id string, unit_price decimal(18,2), unit_cost decimal(18,2), category string",
    )
    with pytest.raises(Exception):
        products.enrich_with_catalog(tx, catalog).collect()


def _made_up_products(spark, amounts):
    rows = [(f"P{i:05d}", Decimal(amount), Decimal(1), i) for i, amount in enumerate(amounts)]
    return spark.createDataFrame(rows, "product_id string, total_amount decimal(28,2), margin decimal(28,2), quantity bigint")


def _share_off(rows) -> float:
    """By how many percentage points a cumulative share lies outside of what the order of equal products allows."""
    total, above, off = sum(r.total_amount for r in rows), {}, 0.0
    running = Decimal(0)
    for amount in sorted({r.total_amount for r in rows}, reverse=True):
        tied = amount * sum(r.total_amount == amount for r in rows)
        above[amount] = running, running + tied
        running += tied
    for r in rows:
        low, high = (above[r.total_amount][0] + r.total_amount) * 100 / total, above[r.total_amount][1] * 100 / total
        off = max(off, float(min(low, high)) - r.cumulative_pct, r.cumulative_pct - float(max(low, high)))
    return off


@pytest.mark.parametrize(
    "amounts",
    [
        [round(1e7 / (i + 1) ** 1.3, 2) for i in range(1500)],
        [5] * 400 + [5.01] * 300 + [1000] + [0] * 20,
        [100 + i / 100 for i in range(1200)],
        [-3, -3, 8, 20, 0.01],
        [7],
    ],
)
def test_approximate_shares_stay_within_their_error(spark, amounts):
    got = portfolio.approx_abc_classify(_made_up_products(spark, [str(a) for a in amounts])).collect()
    assert len(got) == len(amounts) and _share_off(got) <= 0.1 + 1e-9
    for r in got:
        assert r.abc_class == ("A" if r.cumulative_pct <= 80 else "B" if r.cumulative_pct <= 95 else "C")


def test_approximate_shares_without_revenue(spark):
    got = portfolio.approx_abc_classify(_made_up_products(spark, ["-1", "0", "1"])).collect()
    assert [(r.revenue_pct, r.cumulative_pct, r.abc_class) for r in got] == [(None, None, "C")] * 3
    assert portfolio.approx_abc_classify(_made_up_products(spark, [])).count() == 0


def test_approximate_shares_differ_only_near_a_threshold(spark, sf001):
    exact = {r.product_id: r for r in products_plan.abc_analysis(spark, sf001).collect()}
    frame = products_plan.approx_abc_analysis(spark, sf001)
    got = frame.collect()
    assert frame.columns == portfolio.ABC_COLUMNS and len(got) == len(exact) and _share_off(got) <= 0.1 + 1e-9
    assert all(r[:4] == exact[r.product_id][:4] and abs(r.revenue_pct - exact[r.product_id].revenue_pct) < 1e-9 for r in got)
    assert "Sort" not in frame._jdf.queryExecution().executedPlan().toString()
