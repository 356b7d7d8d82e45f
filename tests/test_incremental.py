"""The daily refresh, stopped and resumed, ends with the batch scores."""

from __future__ import annotations
from ledgerlens.plans import customers


def test_reports_read_saved_scores(spark, sf001, scratch_dir):
    saved = customers.rfm_segmentation(spark, sf001, scratch_dir)
    assert saved.columns[0] == "customer_id"
    for job, table in ((customers.segment_counts, "segment_counts"), (customers.segment_stats, "segment_means")):
        anew, report = job(spark, sf001), job(spark, "no-such-folder", scratch_dir)
        written = spark.read.parquet(f"{scratch_dir}/{table}")
        assert sorted(anew.collect()) == sorted(report.collect()) == sorted(written.collect())


def test_report_pages_come_from_saved_scores_alone(spark, sf001, scratch_dir):
    first = sorted(customers.saved_scores_report(spark, sf001, scratch_dir).collect())
    assert sorted(customers.report_from_saved_scores(spark, scratch_dir).collect()) == first
    for job in (customers.segment_report, customers.segment_profile, customers.distinct_segments, customers.customer_kpis):
        written = spark.read.parquet(f"{scratch_dir}/report/{job.__name__}")
        assert sorted(written.collect()) == sorted(job(spark, sf001).collect())
