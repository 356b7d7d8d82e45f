"""Delivered-line parsing, quarantine, file audit and merging, against plain Python."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

import feed_rules_in_python as ref
from ledgerlens.plans import feed as feed_jobs
from ledgerlens.schemas import TRANSACTION_FEED
from ledgerlens.sources import feed
from ledgerlens.sources.tables import read_sale_records, read_transaction_feed


def _expected(lines):
    """Classify every line in Python; first valid delivery per ID wins."""
    status, winners = {}, {}
    for row in sorted(lines, key=lambda r: (r.received_at, r.file_name, r.line_no)):
        kind, typed = ref.classify(row.line)
        status[(row.file_name, row.line_no)] = kind
        if kind == "valid" and typed["transaction_id"] not in winners:
            winners[typed["transaction_id"]] = (row, typed)
    return status, winners


def _check_against_python(spark, lines_df):
    lines = lines_df.collect()
    status, winners = _expected(lines)
    classified = feed.classify_lines(lines_df).select("file_name", "line_no", "status").collect()
    got_status = {(r.file_name, r.line_no): r.status for r in classified}
    assert got_status == status
    ingested = {r.transaction_id: r for r in feed.ingest_lines(lines_df).collect()}
    assert set(ingested) == set(winners)
    for tid, (row, typed) in winners.items():
        got = ingested[tid]
        assert (got.file_name, got.line_no, got.loaded_at) == (row.file_name, row.line_no, row.received_at)
        for c in ref.COLUMNS:
            assert got[c] == typed[c], (tid, c, got[c], typed[c])


def test_feed_rules_match_python_on_samples(spark, sf001, odd):
    for folder in (sf001, odd):
        _check_against_python(spark, read_transaction_feed(spark, folder))


def test_made_up_edge_lines(spark):
    # Lines made up for the test: byte-order mark, CR endings, quotes, bad dates and amounts.
    header = ref.HEADER
    raw = [
        "﻿" + header,
        "TRX_1, \"CUST_1\" ,2024-03-01 10:11:12.123456,P1,2,12.5,5,A,25,10,15\r",
        "TRX_2,,2024-03-01,P1,,12.50,,B,,,",
        "TRX_3,C3,2024-02-30,P1,1,1,1,A,1,1,0",
        "TRX_4,C4,2024-03-01 10:11:12,P1,two,1,1,A,1,1,0",
        "TRX_5,C5,2024-03-01,P1,1,-1.00,1,A,1,1,0",
        "TRX_6,C6,2024-03-01,P1,1,1.001,1,A,1,1,0",
        "TRX_7,C7,2024-03-01,P1,1,1,1,A,1,1,0,extra",
        "",
        header,
        "TRX_1,C9,2024-03-02,P2,1,1,1,A,1,1,0",
        '"TRX_8","C,8",2024-03-01,P1,1,1,1,A,1,1,0',
    ]
    rows = [("f1.csv", i + 1, line, datetime(2024, 3, 5)) for i, line in enumerate(raw)]
    df = spark.createDataFrame(rows, TRANSACTION_FEED)
    got = {r.line_no: (r.status, r.reason) for r in feed.classify_lines(df).collect()}
    assert [got[i][0] for i in range(1, 13)] == [
        "skipped", "valid", "valid", "rejected", "rejected", "rejected", "rejected", "rejected",
        "skipped", "skipped", "valid", "valid",
    ]
    assert all(reason for status, reason in got.values() if status == "rejected")
    first = {r.transaction_id: r for r in feed.ingest_lines(df).collect()}
    assert first["TRX_1"].line_no == 2 and first["TRX_1"].customer_id == "CUST_1"
    assert str(first["TRX_1"].unit_price) == "12.50"
    assert first["TRX_8"].customer_id == "C,8"
    audit = feed.file_audit(feed.classify_lines(df), feed.ingest_lines(df)).first()
    assert (audit.lines, audit.skipped, audit.valid, audit.rejected, audit.repeats) == (12, 3, 4, 5, 1)
    _check_against_python(spark, df)


def test_audit_laws_and_rejects(spark, sf001):
    audit = feed_jobs.feed_file_audit(spark, sf001)
    bad = audit.where(
        (F.col("lines") != F.col("skipped") + F.col("valid") + F.col("rejected")) | (F.col("repeats") > F.col("valid"))
    )
    assert bad.count() == 0
    rejects = feed_jobs.feed_rejects(spark, sf001)
    assert rejects.where(F.col("reason").isNull() | (F.col("reason") == "")).count() == 0
    assert rejects.count() == audit.agg(F.sum("rejected")).first()[0]


def test_merge_adds_only_new_ids_and_is_idempotent(spark, sf001, scratch_dir):
    base = read_sale_records(spark, sf001)
    incoming = feed.ingest_lines(read_transaction_feed(spark, sf001)).drop("file_name", "line_no")
    table = f"{scratch_dir}/added"
    once = feed_jobs.merge_into_sales(spark, base, table, incoming)
    n_once = once.count()
    new_ids = incoming.join(base.select("transaction_id").distinct(), "transaction_id", "left_anti").count()
    assert n_once == base.count() + new_ids
    twice = feed_jobs.merge_into_sales(spark, base, table, incoming)
    assert twice.count() == n_once


def test_ingest_goes_on_and_a_rerun_adds_nothing(spark, sf0001, scratch_dir):
    lines = read_transaction_feed(spark, sf0001)
    whole = feed_jobs.ingest_feed(spark, lines, f"{scratch_dir}/whole")
    want = [sorted(map(str, frame.collect())) for frame in (whole.sales, whole.quarantine)]
    first_file = lines.orderBy("received_at", "file_name").first().file_name
    for part in (lines.where(lines.file_name == first_file), lines, lines):
        result = feed_jobs.ingest_feed(spark, part, f"{scratch_dir}/parts")
    assert [sorted(map(str, frame.collect())) for frame in (result.sales, result.quarantine)] == want
