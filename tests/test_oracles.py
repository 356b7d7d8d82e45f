"""Every job with a DuckDB statement of its result agrees with it on the samples."""

from __future__ import annotations

import pytest
from ledgerlens.plans import customers, history, products


def test_history_jobs_match_repeated_scoring(spark, sf0001):
    """Snapshot scoring in one job equals scoring each snapshot separately."""
    from pyspark.sql import functions as F

    from ledgerlens.operators import rfm
    from ledgerlens.sources.tables import read_sale_records

    tx = read_sale_records(spark, sf0001)
    monthly = history.monthly_segment_counts(spark, sf0001)
    for month, end in (("2023-06", "2023-06-30 23:59:59.999999"), ("2024-12", "2024-12-31 23:59:59.999999")):
        alone = rfm.rfm_segmentation(tx, as_of=end, on_duplicate_edges="keep")
        want = {r.segment: r["count"] for r in alone.groupBy("segment").count().collect()}
        got = {r.segment: r.customers for r in monthly.where(F.col("month") == month).collect()}
        assert got == want
