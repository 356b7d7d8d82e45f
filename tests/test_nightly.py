"""The nightly run against its parts, and stopped between two tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import rfm
from ledgerlens.plans import feed as feed_jobs
from ledgerlens.plans import nightly
from ledgerlens.sources.tables import read_sale_records, read_transaction_feed


def _rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_a_stopped_run_ends_in_the_same_tables(spark, request, folder, scratch_dir, monkeypatch):
    data = request.getfixturevalue(folder)
    sales, lines = read_sale_records(spark, data), read_transaction_feed(spark, data)
    whole = nightly.refresh_sales_report(spark, sales, lines, f"{scratch_dir}/whole")

    def stop(*_):
        raise InterruptedError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(nightly.segments, "segment_counts", stop)
        with pytest.raises(InterruptedError):
            nightly.refresh_sales_report(spark, sales, lines, f"{scratch_dir}/stopped")
    assert set(nightly.finished_tables(spark, f"{scratch_dir}/stopped")) == {"rejected_lines", "sales", "customers"}
    for _ in range(2):  # finished, then run once more
        resumed = nightly.refresh_sales_report(spark, sales, lines, f"{scratch_dir}/stopped")
        assert {name: _rows(t) for name, t in resumed.items()} == {name: _rows(t) for name, t in whole.items()}

    clean = whole["sales"]
    assert clean.columns == sales.columns
    ids = {r[0] for r in sales.select("transaction_id").collect()}
    added = {r[0] for r in feed_jobs.feed.ingest_lines(lines).select("transaction_id").collect()} - ids
    assert sorted(map(repr, ids | added)) == sorted(repr(r[0]) for r in clean.select("transaction_id").collect())
    assert whole["customers"].agg(F.sum("frequency")).first()[0] == clean.where("customer_id IS NOT NULL").count()
    assert _rows(whole["customers"]) == _rows(rfm.rfm_segmentation(clean, on_duplicate_edges="keep"))
    assert _rows(whole["rejected_lines"]) == _rows(feed_jobs.feed_rejects(spark, data))
    assert whole["segment_counts"].agg(F.sum("customers")).first()[0] == whole["customers"].count()
