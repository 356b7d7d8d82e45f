"""RFM metrics, quintile scores and segments on hand-worked inputs."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.utils import CapturedException

from fixtures import hand_sales, metrics_frame, sales_frame
from ledgerlens.operators import quantiles, rfm, segments


def _by_customer(df):
    return {r["customer_id"]: r for r in df.collect()}


def test_hand_worked_customers(spark):
    scored = _by_customer(rfm.rfm_segmentation(hand_sales(spark)))
    expected = {
        "CUST_0000": (0, 5, Decimal("5100.00"), "555", "Champions"),
        "CUST_0001": (90, 3, Decimal("1320.00"), "333", "Leales"),
        "CUST_0002": (30, 2, Decimal("400.00"), "422", "Potenciales"),
        "CUST_0003": (365, 4, Decimal("3100.00"), "244", "Regular"),
        "CUST_0004": (699, 1, Decimal("80.00"), "111", "En riesgo"),
    }
    assert set(scored) == set(expected)
    for cust, (rec, freq, mon, code, seg) in expected.items():
        row = scored[cust]
        assert (row.recency, row.frequency, row.monetary, row.rfm_code, row.segment) == (rec, freq, mon, code, seg)


def test_hand_worked_kpis_and_profile(spark):
    scored = rfm.rfm_segmentation(hand_sales(spark))
    kpis = segments.customer_kpis(scored).first()
    assert kpis.customers == 5 and kpis.total_value == Decimal("10000.00") and kpis.mean_value == 2000.0
    profile = segments.segment_profile(segments.segment_stats(scored))
    leales = {r.metric: r.value for r in profile.where(F.col("segment") == "Leales").collect()}
    assert leales["recency"] == pytest.approx(0.8712, abs=1e-4)
    assert leales["frequency"] == pytest.approx(0.5)
    assert leales["monetary"] == pytest.approx(0.2470, abs=1e-4)


def test_recency_counts_whole_days(spark):
    rows = [
        ("T1", "A", datetime(2024, 1, 1, 23, 0), "P", 1, 10, 5),
        ("T2", "B", datetime(2024, 1, 2, 1, 0), "P", 1, 10, 5),
    ]
    metrics = _by_customer(rfm.rfm_metrics(sales_frame(spark, rows)))
    assert metrics["A"].recency == 0
    assert metrics["B"].recency == 0


def test_frequency_counts_rows_and_customerless_rows_set_the_date(spark):
    rows = [
        ("T1", "A", datetime(2024, 1, 1), "P", 1, 10, 5),
        ("T1", "A", datetime(2024, 1, 1), "P", 2, 10, 5),
        (None, "A", datetime(2024, 1, 3), "P", 3, 10, 5),
        ("T9", None, datetime(2024, 1, 11), "P", 1, 10, 5),
    ]
    metrics = _by_customer(rfm.rfm_metrics(sales_frame(spark, rows)))
    assert list(metrics) == ["A"]
    assert metrics["A"].frequency == 3
    assert metrics["A"].monetary == Decimal("60.00")
    assert metrics["A"].recency == 8
    date = rfm.analysis_date(sales_frame(spark, rows)).first()[0]
    assert date == datetime(2024, 1, 11)


def test_as_of_drops_later_rows(spark):
    rows = [
        ("T1", "A", datetime(2024, 1, 1), "P", 1, 10, 5),
        ("T2", "A", datetime(2024, 3, 1), "P", 1, 10, 5),
        ("T3", "B", datetime(2024, 2, 1), "P", 1, 10, 5),
    ]
    metrics = _by_customer(rfm.rfm_metrics(sales_frame(spark, rows), as_of="2024-02-01 00:00:00"))
    assert metrics["A"].frequency == 1 and metrics["A"].recency == 31
    assert metrics["B"].recency == 0


def _edges(spark, values):
    df = metrics_frame(spark, {"frequency": values})
    row = quantiles.quantile_edges(df, ["frequency"]).first()
    return [row[f"edge_{k}"] for k in range(6)]


def _bins(spark, values, mode="raise"):
    df = metrics_frame(spark, {"frequency": values})
    scored = quantiles.quantile_scores(df, ["frequency"], reverse=(), on_duplicate_edges=mode)
    got = {r.customer_id: r.f_score for r in scored.collect()}
    return [got[f"C{i:03d}"] for i in range(len(values))]


def test_quintile_edges_and_bins(spark):
    assert _edges(spark, list(range(1, 11))) == pytest.approx([1, 2.8, 4.6, 6.4, 8.2, 10])
    assert _bins(spark, list(range(1, 11))) == [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]
    values = [1, 2, 2, 2, 3, 4, 5, 6, 7, 8, 9]
    assert _edges(spark, values) == pytest.approx([1, 2, 3, 5, 7, 9])
    assert _bins(spark, values) == [1, 1, 1, 1, 2, 3, 3, 4, 4, 5, 5]
    assert _bins(spark, [10, 20]) == [1, 5]


def test_repeated_edges_fail_unless_kept(spark):
    values = [1, 1, 1, 1, 1, 1, 2, 3, 4, 5]
    with pytest.raises((PySparkException, CapturedException, Exception)):
        _bins(spark, values)
    assert _bins(spark, values, "keep") == [1, 1, 1, 1, 1, 1, 4, 4, 5, 5]
    with pytest.raises(Exception):
        _bins(spark, [7])
    assert _bins(spark, [7], "keep") == [1]


def test_rank_formula_matches_pandas_qcut(spark):
    pd = pytest.importorskip("pandas")
    import numpy as np

    rng = np.random.default_rng(7)
    for trial in range(4):
        values = rng.integers(0, 40 + 60 * trial, size=97).tolist()
        try:
            expected = pd.qcut(pd.Series(values), q=5, labels=[1, 2, 3, 4, 5]).astype(int).tolist()
        except ValueError:
            continue
        assert _bins(spark, values) == expected


def test_only_values_near_an_edge_are_sorted(spark, monkeypatch):
    """Order statistics are exact, with refunds, large sums and no value at all, though few rows get into the running count."""
    values = [None, -10**12, -250, -3, 0, 0, 10**15, *[7 * i % 20011 for i in range(20000)]]
    sorted_rows = []

    def counted(df, *args, **kwargs):
        sorted_rows.append(df.count())
        return running_sum(df, *args, **kwargs)

    running_sum = quantiles.running_sum
    monkeypatch.setattr(quantiles, "running_sum", counted)
    metrics = spark.createDataFrame([(None if v is None else Decimal(v),) for v in values], "monetary decimal(28,2)")
    got = quantiles.order_statistics(metrics, ["monetary"]).first()
    ranked = sorted(values, key=lambda v: (v is not None, v))
    assert [got.n, got.o_1, got.o_2, got.o_3, got.o_4] == [len(values), *[ranked[(len(values) - 1) * k // 5] for k in range(1, 5)]]
    assert sorted_rows[0] < len(values) / 20


def test_reversed_recency_and_equal_values_share_scores(spark):
    df = metrics_frame(spark, {"recency": [5, 5, 1, 9, 3, 3, 7, 0, 2, 8]})
    scored = quantiles.quantile_scores(df, ["recency"], on_duplicate_edges="keep").collect()
    by_value = {}
    for r in scored:
        by_value.setdefault(r.recency, set()).add(r.r_score)
    assert all(len(s) == 1 for s in by_value.values())
    ordered = [next(iter(by_value[v])) for v in sorted(by_value)]
    assert ordered == sorted(ordered, reverse=True)


def test_segment_rules_cover_all_score_triples(spark):
    triples = list(product(range(1, 6), repeat=3))
    df = spark.createDataFrame(triples, "r_score int, f_score int, m_score int")
    counts = {r.segment: r["count"] for r in rfm.assign_segments(df).groupBy("segment").count().collect()}
    assert counts == {"Champions": 8, "Leales": 19, "Potenciales": 33, "En riesgo": 8, "Regular": 57}


def test_drilldown_unknown_or_null_segment_is_empty(spark):
    scored = rfm.rfm_segmentation(hand_sales(spark))
    assert segments.customers_in_segment(scored, "Champions").count() == 1
    assert segments.customers_in_segment(scored, "champions").count() == 0
    empty = segments.customers_in_segment(scored, None)
    assert empty.count() == 0 and empty.columns == rfm.SCORED_COLUMNS


def test_double_rounding_of_segment_means(spark):
    stats = spark.createDataFrame([("S", 10.149, 0.125, 1.015)], "segment string, recency double, frequency double, monetary double")
    once = stats.select(
        "segment",
        *[F.rint(F.col(c) * 100) / 100 for c in ("recency", "frequency", "monetary")],
    ).toDF("segment", "recency", "frequency", "monetary")
    row = once.first()
    assert (row.recency, row.frequency, row.monetary) == (10.15, 0.12, 1.01)
    assert segments.segment_report(once).first().recency == 10.2
