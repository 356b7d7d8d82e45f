"""Jobs that score two snapshots at once equal two separate scorings."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from ledgerlens.operators import rfm
from ledgerlens.plans import history
from ledgerlens.sources.tables import read_sale_records


def _segments(df):
    return {r.customer_id: r.segment for r in df.select("customer_id", "segment").collect()}


def test_segment_migration_equals_two_scorings(spark, sf001):
    tx = read_sale_records(spark, sf001)
    cutoff = history.MIGRATION_FROM
    up_to_cutoff = tx.where(F.col("transaction_date") <= F.lit(cutoff).cast("timestamp_ntz"))
    before = _segments(rfm.rfm_segmentation(up_to_cutoff, as_of=cutoff, on_duplicate_edges="keep"))
    after = _segments(rfm.rfm_segmentation(tx, on_duplicate_edges="keep"))
    want = Counter((before.get(c), s) for c, s in after.items())
    got = {(r.from_segment, r.to_segment): r.customers for r in history.segment_migration(spark, sf001).collect()}
    assert got == dict(want)
    assert sum(got.values()) == len(after)


def test_late_row_changes_equal_two_scorings(spark, sf001):
    tx = read_sale_records(spark, sf001)
    cutoff = F.lit(history.LOAD_CUTOFF).cast("timestamp_ntz")
    early = _segments(rfm.rfm_segmentation(tx.where(F.col("loaded_at") <= cutoff), on_duplicate_edges="keep"))
    final = _segments(rfm.rfm_segmentation(tx, on_duplicate_edges="keep"))
    want = {
        c: (early.get(c), final.get(c))
        for c in set(early) | set(final)
        if early.get(c) != final.get(c)
    }
    got = {
        r.customer_id: (r.segment_at_cutoff, r.segment_final)
        for r in history.late_row_segment_changes(spark, sf001).collect()
    }
    assert got == want


def test_month_end_counts_equal_a_scoring_of_that_month(spark, sf001):
    tx = read_sale_records(spark, sf001)
    end = "2023-07-31 23:59:59.999999"
    then = tx.where(F.col("transaction_date") <= F.lit(end).cast("timestamp_ntz"))
    want = Counter(_segments(rfm.rfm_segmentation(then, as_of=end, on_duplicate_edges="keep")).values())
    got = history.monthly_segment_counts(spark, sf001).where("month = '2023-07'").collect()
    assert {r.segment: r.customers for r in got} == dict(want)
