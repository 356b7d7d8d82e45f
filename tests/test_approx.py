"""Sketch quintiles stay inside their stated rank bounds, checked by brute force."""

from __future__ import annotations

import math

import numpy as np

from ledgerlens.operators import rfm
from ledgerlens.plans import customers
from ledgerlens.sources.tables import read_sale_records

METRICS = ("recency", "frequency", "monetary")


def _metric_values(spark, data_dir):
    rows = rfm.rfm_metrics(read_sale_records(spark, data_dir)).collect()
    return {m: np.array(sorted(float(r[m]) for r in rows)) for m in METRICS}


def test_sketch_edges_obey_rank_bounds(spark, sf001):
    values = _metric_values(spark, sf001)
    edges = {r.metric: r for r in customers.approx_quantile_edges(spark, sf001).collect()}
    assert set(edges) == set(METRICS)
    for m, v in values.items():
        n = len(v)
        row = edges[m]
        assert row.edge_0 == v[0] and row.edge_5 == v[-1]
        for k in range(1, 5):
            e = row[f"edge_{k}"]
            assert np.any(np.isclose(v, e, rtol=0, atol=1e-9)), (m, k, e)
            below = int(np.sum(v < e - 1e-9))
            at_or_below = int(np.sum(v <= e + 1e-9))
            assert below <= math.ceil(n * k / 5 + 0.01 * n), (m, k)
            assert at_or_below >= math.floor(n * k / 5 - 0.01 * n), (m, k)


def test_sketch_scores_differ_by_at_most_one_near_boundaries(spark, sf001):
    exact = {r.customer_id: r for r in customers.rfm_segmentation_keep_ties(spark, sf001).collect()}
    approx = customers.approx_rfm_scores(spark, sf001).collect()
    assert len(approx) == len(exact)
    values = _metric_values(spark, sf001)
    n = len(exact)
    for r in approx:
        e = exact[r.customer_id]
        for metric, score in (("recency", "r_score"), ("frequency", "f_score"), ("monetary", "m_score")):
            if r[score] == e[score]:
                continue
            assert abs(r[score] - e[score]) == 1
            v = values[metric]
            x = float(r[metric])
            lo, hi = int(np.sum(v < x - 1e-9)), int(np.sum(v <= x + 1e-9))
            near = any(
                min(abs(rank - n * k / 5) for rank in (lo, hi)) < 0.01 * n + 1 or lo <= n * k / 5 <= hi
                for k in range(1, 5)
            )
            assert near, (r.customer_id, metric)
    # Equal metric values keep equal scores.
    by_value = {}
    for r in approx:
        by_value.setdefault(("m", r.monetary), set()).add(r.m_score)
        by_value.setdefault(("f", r.frequency), set()).add(r.f_score)
        by_value.setdefault(("r", r.recency), set()).add(r.r_score)
    assert all(len(s) == 1 for s in by_value.values())
